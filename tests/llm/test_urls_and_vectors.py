import hashlib
import math
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.llm.centroid_clusters import candidates, cluster_vectors, hilbert_positions, nearest
from churnlens.llm.url_filter import JUNK_PATTERNS, SITE_RULES, Rule, RuleIndex, judge_urls, page_verdicts, whole_tokens
from churnlens.llm.whitening import leading_components, whiten

# Made-up addresses.
URLS = [
    None,
    "",
    "no-scheme.example.net/en/",
    "http://",
    "http://example.net",
    "http://EXAMPLE.net/",
    "https://a.b.example.net/en/x?q=/de/#en",
    "https://example.net/EN/x",
    "https://notexample.net/en",
    "https://badexample.com/de/1",
    "https://example.com/de/1",
    "https://x.example.com/en/de/",
    "ftp://free.casino-win.org/fr/",
    "ftp://free.casino-win.org/de/",
    "http://casinos.example.org/a",
    "http://a.org/fr?x=http://b.net/en/",
    "http://a.org#://b.net/",
    "http://user@net/x",
    "http://a.net:80/x",
    "http://x.net/casino",
    "http://İ.ORG/fr/é",
    "://net/" + "casin" * 5000,
    "http://a.b/\n/casino",
]


def plain_verdict(url):
    """The same rules, each tried on every URL."""
    url = url or ""
    host, path = "", ""
    if "://" in url:
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fit = []
    for rule in SITE_RULES:
        h, p = rule.text.split("/", 1)
        if (host == h or host.endswith("." + h)) and path.startswith("/" + p):
            fit.append(rule)
    if fit:
        best = max(fit, key=lambda r: len(r.text))
        return host, path, best.text, best.action
    words = re.split("[^a-z0-9]", "".join(c.lower() if "A" <= c <= "Z" else c for c in url))
    junk = any(r.text.strip("^") in words for r in JUNK_PATTERNS)
    return host, path, None, "block" if junk else "allow"


def test_verdicts_equal_every_rule_tried_on_every_url(spark):
    rows = [(i, u, "x") for i, u in enumerate(URLS)]
    pages = spark.createDataFrame([*rows, rows[6]], "page_id bigint, url string, verdict string")
    got = judge_urls(pages, SITE_RULES + JUNK_PATTERNS).collect()
    assert len(got) == len(URLS) + 1
    for r in got:
        assert (r["host"], r["path"], r["rule"], r["verdict"]) == plain_verdict(URLS[r["page_id"]]), URLS[r["page_id"]]
    assert judge_urls(pages.limit(0), SITE_RULES).count() == 0


def test_pages_of_the_tables(spark, sf0001):
    urls = dict(spark.read.parquet(f"{sf0001}/pages.parquet").select("page_id", "url").collect())
    got = page_verdicts(spark, sf0001).collect()
    assert sorted(r["page_id"] for r in got) == sorted(urls)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == plain_verdict(urls[r["page_id"]]) for r in got)


def test_rules_lie_under_their_rarest_whole_token():
    assert whole_tokens(Rule("example.net/en/x", "allow")) == ["example", "net", "en"]
    assert whole_tokens(Rule("ad^rare*word^", "block")) == []
    assert whole_tokens(Rule("^ad^rare^*", "block")) == ["ad", "rare"]
    index = RuleIndex([Rule("^ad^rare^*", "block"), Rule("*any*", "block")], {"ad": 9, "rare": 1})
    assert list(index.by_token) == ["rare"] and len(index.always) == 1
    assert index.judge("http://x/ad/rare/")[2].text == "^ad^rare^*"
    assert index.judge("http://x/many")[2].text == "*any*"
    assert index.judge("http://x/adrare/")[2] is None


@pytest.mark.parametrize("text", ["/en/", "example.net"])
def test_site_rules_need_host_and_slash(text):
    with pytest.raises(ValueError):
        RuleIndex([Rule(text, "block")], {})


# ---------------------------------------------------------------- vectors

NAN, INF = float("nan"), float("inf")


def made_up_vectors(rows=300, size=64, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(rows, size)) * np.linspace(2, 0.5, size)
    x[rows // 2 : rows // 2 + rows // 3] = x[0]  # a vector that a third of the rows share
    return [(i, [float(v) for v in np.float32(row)], 0) for i, row in enumerate(x)]


def odd_vectors(size=64):
    return [(-1, None, 1), (-2, [1.0] * (size - 1) + [None], 1), (-3, [1.0] * (size - 1) + [NAN], 1), (-4, [INF] + [1.0] * (size - 1), 1), (-5, [], 1), (-6, [1.0, 2.0], 1)]


SCHEMA = "vec_id bigint, embedding array<float>, distance int"


@pytest.mark.parametrize("matrix", ["random", "equal values", "diagonal", "zero", "one by one", "low rank"])
def test_leading_components_solve_the_eigenproblem(matrix):
    rng = np.random.default_rng(1)
    q = np.linalg.qr(rng.normal(size=(30, 30)))[0]
    a = {
        "random": q * np.linspace(1, 9, 30) @ q.T,
        "equal values": q * np.array([5.0] * 4 + [1.0] * 26) @ q.T,
        "diagonal": np.diag(np.arange(30.0)),
        "zero": np.zeros((5, 5)),
        "one by one": np.array([[3.0]]),
        "low rank": np.outer(q[0], q[0]) * 1e9,
    }[matrix]
    values, columns = leading_components(a, 4)
    expected = np.linalg.eigvalsh(a)[::-1][:4]
    scale = max(np.abs(a).max(), 1.0)
    assert np.allclose(values, expected, atol=1e-13 * scale * len(a))
    assert np.allclose(columns.T @ columns, np.eye(len(expected)), atol=1e-12)
    assert np.allclose(a @ columns, columns * values, atol=1e-12 * scale * len(a))


def test_whitened_vectors_equal_a_plain_fit(spark):
    good = made_up_vectors()
    vectors = spark.createDataFrame(good + odd_vectors() + [good[7]], SCHEMA)
    got = whiten(vectors).collect()
    assert len(got) == 4 * (len(good) + 1)
    x = np.array([[math.floor(256 * v) for v in row[1]] for row in good])
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    covariance = (distinct - sums / n).T @ (distinct - sums / n) / n
    values, columns = np.linalg.eigh(covariance)
    plain = (x - sums / n) @ columns[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    signs = {c: np.sign(next(r["whitened"] for r in got if r["vec_id"] == 1 and r["component"] == c) * plain[1, c - 1]) for c in range(1, 5)}
    for r in got:
        c = r["component"]
        assert r["whitened"] == pytest.approx(signs[c] * plain[r["vec_id"], c - 1], abs=1e-9)
        assert r["explained"] == pytest.approx(values[::-1][c - 1] / values.sum(), rel=1e-9)
        assert r["deviation"] == sum((n * int(v) - int(s)) ** 2 for v, s in zip(x[r["vec_id"]], sums))
        assert r["n"] == n and 0 <= r["identity_error"] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    assert whiten(same).count() == 0
    assert whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [2.0, 4.0], 0), (3, [1e30, 0.0], 0)], SCHEMA)
    assert [r["component"] for r in whiten(line.where("vec_id < 3")).orderBy("vec_id").collect()] == [1, 1]


def test_curve_visits_every_cell_and_moves_to_neighbours():
    for axes, bits in [(2, 3), (3, 2), (5, 1), (1, 4)]:
        cells = np.indices([2**bits] * axes).reshape(axes, -1).T
        places = hilbert_positions(cells, bits)
        assert sorted(places.tolist()) == list(range(len(cells)))
        path = cells[np.argsort(places)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_candidates_always_hold_the_nearest_centroid():
    rng = random.Random(4)
    for _ in range(300):
        x = np.array([[rng.randint(-9, 9) + 20 * (i % 2) for i in range(3)] for _ in range(5)])
        c = np.array([[rng.randint(-30, 30) for _ in range(3)] for _ in range(6)])
        possible = candidates(x.min(axis=0), x.max(axis=0), c)
        best, distances = nearest(x, c[possible])
        plain = ((x[:, None] - c) ** 2).sum(axis=2)
        assert possible[best].tolist() == plain.argmin(axis=1).tolist() and distances.tolist() == plain.min(axis=1).tolist()


def plain_clusters(vectors, clusters, rounds, seed):
    x = {i: [math.floor(256 * v) for v in row] for i, row, _ in vectors}
    order = sorted(x, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [list(x[i]) for i in order[:clusters]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in x.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            if own := [x[i] for i, (_, c) in found.items() if c == k]:
                centroids[k] = [sum(column) // len(own) for column in zip(*own)]
    return {i: (k, d, hashlib.sha256(",".join(map(str, centroids[k])).encode()).hexdigest()) for i, (d, k) in assign().items()}


@pytest.mark.parametrize("clusters", [7, 500])
def test_clusters_equal_plain_rounds(spark, clusters):
    good = made_up_vectors(rows=240, size=6)
    got = cluster_vectors(spark.createDataFrame(good + odd_vectors(6), SCHEMA), clusters, 3, 2, 6).collect()
    expected = plain_clusters(good, clusters, 3, 2)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in got} == expected and len(got) == len(good)
    for r in got:
        assert r["cluster_inertia"] == sum(d for k, d, _ in expected.values() if k == r["cluster"])
        assert r["inertia"] == sum(d for _, d, _ in expected.values())


def test_clusters_of_repeated_rows_and_no_rows(spark):
    rows = spark.createDataFrame(made_up_vectors(rows=4, size=3), SCHEMA)
    assert cluster_vectors(rows.unionByName(rows), 2, 2, 2, 3).count() == 8
    assert cluster_vectors(rows, 2, 2, 2, 5).count() == 0
    assert cluster_vectors(rows.where(F.lit(False)), 2, 2, 2, 3).columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"]
