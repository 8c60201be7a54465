import hashlib
import itertools
import random
import re
import time
from collections import Counter

import pytest
from churnlens.llm.decontamination import find_contamination
from churnlens.llm.merkle import changed_paragraphs, edit_fingerprints, fingerprint, likeness, with_next_document
from churnlens.llm.sharding import assign_shards
from churnlens.llm.toxicity import TOKEN_COST, maximal_segments, score_texts, train_toxicity
from odd_texts import no_docs, odd_docs
from pyspark.sql import functions as F


def edited_copies(seed=3, families=6, copies=14):
    """Made-up texts in families; copies have up to a third of their words changed."""
    pick = random.Random(seed)
    texts = []
    for f in range(families):
        base = [f"w{pick.randint(0, 400)}" for _ in range(pick.choice([3, 20, 90]))]
        for _ in range(copies):
            rate = pick.choice([0, 0.02, 0.05, 0.1, 0.15])
            texts.append(" ".join(f"n{pick.randint(0, 9999)}" if pick.random() < rate else w for w in base))
    return texts


def brute_groups(texts, length, percent):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        n = min(length, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    part = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
    return part


def test_shards_are_even_and_mixed(spark, odd_docs, no_docs):
    rows = [(i, f"text {i}", "big" if i % 3 else f"small{i % 2}") for i in range(1001)]
    out = assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), 8, bucket_rows=100).collect()
    sizes = Counter(r.shard for r in out)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(out) == 1001
    assert all(sorted(r.slot for r in out if r.shard == s) == list(range(n)) for s, n in sizes.items())
    for source, total in Counter(r[2] for r in rows).items():
        held = Counter(r.shard for r in out if r.source == source)
        assert all(abs(held[s] - total / 8) <= 2 for s in range(8))
    assert assign_shards(odd_docs, 8).count() == odd_docs.count()
    assert assign_shards(no_docs, 8).count() == 0


def test_small_sources_spread_over_all_shards(spark):
    rows = [(i, f"text {i}", f"site{i}" if i % 2 else "big") for i in range(4000)]
    out = assign_shards(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), 8, bucket_rows=100).collect()
    held = Counter(r.shard for r in out if r.source != "big")
    assert all(abs(held[s] - 250) <= 60 for s in range(8))


def test_fingerprints_locate_edits(spark):
    a = "First line. It has two sentences.\nSecond line.\n\nThird, in a new section."
    pairs = [(a, a), (a, a.replace("Second", "Other")), (a, "Nothing alike here"), ("", None), ("", "x")]
    left, right = fingerprint(F.col("a")), fingerprint(F.col("b"))
    rows = spark.createDataFrame(pairs, "a string, b string").select(likeness(left, right).alias("s"), changed_paragraphs(left, right).alias("c")).collect()
    assert [round(r.s, 2) for r in rows] == [1.0, 0.6, 0.0, 1.0, 0.0]
    assert [[tuple(p) for p in r.c] for r in rows] == [[], [(1, 2)], [(1, 1), (1, 2), (2, 1)], [], [(1, 1)]]


def plain_fingerprint(text):
    """The same tree, built node by node."""
    md5 = lambda parts: hashlib.md5("".join(parts).encode()).hexdigest()
    sections = []
    for section in (text or "").split("\n\n"):
        paragraphs = []
        for paragraph in section.split("\n"):
            leaves = [md5(p) for p in re.findall(r"(?s)[^.!?]{1,80}[.!?]*|[.!?]+", paragraph)]
            paragraphs.append((md5(leaves), "".join(h[:8] for h in leaves)))
        sections.append((md5(h for h, _ in paragraphs), ",".join(f"{h[:16]}.{below}" for h, below in paragraphs)))
    return md5(h for h, _ in sections) + ":" + ";".join(f"{h[:16]}/{below}" for h, below in sections)


def test_edit_fingerprints_equal_plain_trees(spark, odd_docs, scratch):
    pick = random.Random(9)
    texts = ["".join(pick.choice(["word ", "é. ", "!?", "\n", "\n\n", "日本" * 50]) for _ in range(pick.randint(0, 60))) for _ in range(60)]
    made_up = {i * 7: t for i, t in enumerate([*texts, None, "", "ab", "\n\n\n", texts[0]])}
    spark.createDataFrame([(i, t, "x") for i, t in made_up.items()], "doc_id bigint, text string, fingerprint string").write.parquet(f"{scratch}/documents.parquet")
    got = {r.doc_id: r for r in edit_fingerprints(spark, scratch).collect()}
    order = sorted(made_up, reverse=True)
    for i, following in zip(order, [*order[1:], order[0]]):
        text, after = made_up[i] or "", made_up[following] or ""
        edited = text[: len(text) - len(text) // 3] + after[: len(text) // 3]
        trees = [plain_fingerprint(t) for t in (text, edited, after)]
        leaves = [set(re.findall("[0-9a-f]{8}", "".join(p.split(".")[1] for p in re.split("[,;]", t.split(":")[1])))) for t in trees]
        near = [1.0 if t == trees[0] else len(leaves[0] & x) / max(len(leaves[0] | x), 1) for t, x in zip(trees, leaves)]
        want = (len(text), hashlib.sha256(edited.encode()).hexdigest(), trees[0], trees[1], pytest.approx(near[1]), pytest.approx(near[2]))
        assert tuple(got[i])[1:] == want


def test_next_document_wraps_around(spark, no_docs):
    ids = [5, 9, 1000, 1001, 70000, 70001, *range(200000, 204000)]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id bigint, text string")
    assert {r.doc_id: int(r.next_text) for r in with_next_document(docs).collect()} == dict(zip(ids, [ids[-1], *ids[:-1]]))
    assert with_next_document(no_docs).count() == 0


def test_reordered_passages_are_found(spark, odd_docs, no_docs):
    a, b = "the quick brown fox jumps over", "a very lazy dog near the old river"
    items = spark.createDataFrame([(1, f"{a} {b}"), (2, "two words"), (3, None), (4, "")], "item_id int, text string")
    docs = [(1, f"Start. {b.upper()}, then: {a}!"), (2, f"only {a} here"), (3, "has two words"), (4, "the fox and the dog"), (5, None)]
    found = find_contamination(spark.createDataFrame(docs, "doc_id bigint, text string"), items, block_chars=20).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(1, 1, 1.0), (3, 2, 1.0)}
    twice = find_contamination(spark.createDataFrame(docs, "doc_id bigint, text string"), items.unionByName(items), block_chars=20)
    assert sorted((r.doc_id, r.item_id) for r in twice.collect()) == [(1, 1), (1, 1), (3, 2), (3, 2)]
    assert find_contamination(odd_docs, items).count() == 0
    assert find_contamination(no_docs, items).count() == 0
    assert find_contamination(odd_docs, items.limit(0)).count() == 0


def test_segments_equal_brute_force():
    pick = random.Random(1)
    for _ in range(200):
        places = sorted(pick.sample(range(1, 300), 6))
        hits = [(p, p, p + 1, pick.choice([0.5, 1.0, 2.0])) for p in places]

        def score(i, j):
            return sum(h[3] for h in hits[i : j + 1]) - TOKEN_COST * (hits[j][0] - hits[i][0] - (j - i))

        def split(i, j):
            # The best segment, then the best ones on either side of it.
            if i > j:
                return []
            _, a, b = max(((round(score(a, b), 9), -(b - a), -a), a, b) for a in range(i, j + 1) for b in range(a, j + 1))
            return [*split(i, a - 1), (hits[a][1], hits[b][2]), *split(b + 1, j)]

        assert [(a, b) for a, b, _ in maximal_segments(hits)] == split(0, len(hits) - 1)


def test_sparse_hits_take_linear_time():
    start = time.process_time()
    assert len(maximal_segments([(1000 * i, i, i + 1, 1.0) for i in range(1, 200_001)])) == 200_000
    assert time.process_time() - start < 5


def test_toxic_texts_score_high_on_unseen_documents(spark, odd_docs, no_docs):
    # Made-up insults in made-up prose.
    pick, common = random.Random(5), [f"{a}{b}" for a in ("ba", "ko", "mi", "tu") for b in ("len", "ra", "sto", "vik")]
    rows = [(i, " ".join(pick.choice(common) for _ in range(60)), int(i % 5 == 0)) for i in range(1500)]
    rows = [(i, t + (" " + " ".join(pick.choices(["zogbert", "blarghead"], k=3)) if y else ""), y) for i, t, y in rows]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train_toxicity(table, table.select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in score_texts(table, model).collect()}
    assert all((scores[i] >= 0.7) == bool(y) for i, _, y in rows)
    assert score_texts(odd_docs, model).where("score >= 0.7").count() == 0
    assert score_texts(odd_docs, train_toxicity(no_docs, table.select("doc_id", "toxic"))).count() == odd_docs.count()
