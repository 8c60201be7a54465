"""Document fingerprints as Merkle trees over sections, paragraphs and passages.

A text is cut into sections at blank lines, into paragraphs at line ends, and into passages at sentence ends or after 80
characters. A passage's hash is taken from its text, and that of a paragraph, a section and the whole from the hashes right
below. So equal roots mean equal texts, and a comparison from the root down enters only the branches that differ. All of it
is DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.llm.documents import read_documents

#: A passage ends with a sentence or after this many characters. Passages keep their spaces: joined, they are the text.
_PASSAGE = r"(?s)[^.!?]{1,80}+[.!?]*+|[.!?]++"
#: Hex digits shown of each hash. Hashes above are taken from all digits.
_ROOT_HEX, _INNER_HEX, _LEAF_HEX = 32, 16, 8
#: Documents that one task orders at a time, on average.
_BUCKET_DOCS = 1_000


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with `value` computed once."""
    return F.transform(F.array(value), use)[0]


def _node(children: Column, mark: str, separator: str) -> Column:
    """A node's hash and what is shown `below` it: each child's own hash, `mark` and what is below that child."""

    def shown(child: Column) -> Column:
        return F.concat(F.substring(child["hash"], 1, _INNER_HEX), F.lit(mark), child["below"])

    return _let(
        children,
        lambda c: F.struct(F.md5(F.array_join(c["hash"], "")).alias("hash"), F.array_join(F.transform(c, shown), separator).alias("below")),
    )


def fingerprint(text: Column) -> Column:
    """The tree in one string: `root:section;section`, a section being `hash/paragraph,paragraph`, a paragraph `hash.passages`
    with eight hex digits for each passage. Equal texts, and only they, have equal roots; NULL counts as empty."""

    def paragraph(p: Column) -> Column:
        hashes = F.transform(F.regexp_extract_all(p, F.lit(_PASSAGE), F.lit(0)), F.md5)
        leaves = lambda h: F.array_join(F.transform(h, lambda leaf: F.substring(leaf, 1, _LEAF_HEX)), "")
        return _let(hashes, lambda h: F.struct(F.md5(F.array_join(h, "")).alias("hash"), leaves(h).alias("below")))

    def section(s: Column) -> Column:
        return _node(F.transform(F.split(s, "\n", -1), paragraph), ".", ",")

    root = _node(F.transform(F.split(F.coalesce(text, F.lit("")), "\n\n", -1), section), "/", ";")
    return _let(root, lambda r: F.concat(F.substring(r["hash"], 1, _ROOT_HEX), F.lit(":"), r["below"]))


def _below_root(tree: Column) -> Column:
    return F.substring(tree, F.lit(_ROOT_HEX + 2), F.length(tree))


def passages(tree: Column) -> Column:
    """The passage hashes of a fingerprint, in order."""
    leaves = F.regexp_replace(_below_root(tree), "[0-9a-f]{%d}[/.]|[,;]" % _INNER_HEX, "")
    return F.regexp_extract_all(leaves, F.lit("[0-9a-f]{%d}" % _LEAF_HEX), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """1 for equal roots, else the share of distinct passages that two fingerprints have in common, from 0 to 1."""
    return F.when(a == b, 1.0).otherwise(
        F.transform(
            F.array(F.struct(F.array_distinct(passages(a)).alias("a"), F.array_distinct(passages(b)).alias("b"))),
            lambda x: F.coalesce(F.size(F.array_intersect(x["a"], x["b"])) / F.nullif(F.size(F.array_union(x["a"], x["b"])), F.lit(0)), F.lit(0.0)),
        )[0]
    )


def _differing(a: Column, b: Column, mark: str) -> Column:
    """Numbers, from 1, of the nodes of `a` whose hash, up to `mark`, differs from that of `b` at the same place."""
    hash_of = lambda nodes, i: F.substring_index(F.try_element_at(nodes, i), mark, 1)
    return F.filter(F.sequence(F.lit(1), F.size(a)), lambda i: ~hash_of(a, i).eqNullSafe(hash_of(b, i)))


def changed_paragraphs(a: Column, b: Column) -> Column:
    """(section, paragraph), each counted from 1, of the paragraphs of `a` that differ from that of `b` at the same place.

    Goes down from the root: of equal trees nothing is compared, and of the others only paragraphs of differing sections.
    """

    def in_section(sections: Column, i: Column) -> Column:
        left, right = (F.split(F.substring_index(F.try_element_at(sections[side], i), "/", -1), ",", -1) for side in ("a", "b"))
        return F.transform(_differing(left, right, "."), lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    sections = F.struct(F.split(_below_root(a), ";", -1).alias("a"), F.split(_below_root(b), ";", -1).alias("b"))
    found = _let(sections, lambda s: F.flatten(F.transform(_differing(s["a"], s["b"], "/"), lambda i: in_section(s, i))))
    same = F.substring_index(a, ":", 1) == F.substring_index(b, ":", 1)
    return F.when(~same, found).otherwise(F.array().cast("array<struct<section:int,paragraph:int>>"))


def with_next_document(docs: DataFrame) -> DataFrame:
    """Adds `next_text`: the text of the document with the next smaller `doc_id`; after the smallest comes the largest.

    Documents are dealt by key range into small buckets, and each bucket also gets the largest document below it, so no task
    sorts all of them. Rows with equal keys follow each other by text; those without a key are left out.
    """
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n, low, high = docs.agg(F.count("*"), F.min("doc_id"), F.max("doc_id")).first()
    if not n:
        return docs.withColumn("next_text", F.lit(""))
    cuts = _cuts(docs, 1 + n // _BUCKET_DOCS)
    bucket = F.lit(0)
    if cuts:
        from pyspark.ml.feature import Bucketizer

        # Doubles keep the order of keys, and equal keys stay together.
        ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="_key", outputCol="_bucket")
        docs = ranges.transform(docs.withColumn("_key", F.col("doc_id").cast("double"))).drop("_key")
        bucket = F.col("_bucket").cast("int")
    docs = docs.withColumn("_bucket", bucket)
    # The largest document of each bucket is also shown to the next one that has documents, the very largest to the first.
    tops = docs.groupBy("_bucket").agg(F.max("doc_id").alias("doc_id"))
    by_bucket = Window.orderBy("_bucket")  # one short row per bucket
    shown = tops.select("doc_id", F.coalesce(F.lead("_bucket").over(by_bucket), F.first("_bucket").over(by_bucket)).alias("_to"))
    guests = docs.drop("_bucket").join(F.broadcast(shown), "doc_id")
    first = shown.agg(F.min("_to")).first()[0]
    rows = docs.withColumn("_guest", F.lit(False)).unionByName(
        guests.select("doc_id", "text", F.col("_to").alias("_bucket"), F.lit(True).alias("_guest"))
    )
    # In the first bucket the guest is the largest document of all; it comes before the smallest, as it does elsewhere.
    order = Window.partitionBy("_bucket").orderBy(F.desc("_guest"), "doc_id", "text")
    return rows.withColumn("next_text", F.lag("text").over(order)).where("NOT _guest").drop("_bucket", "_guest")


def _cuts(docs: DataFrame, buckets: int) -> list[float]:
    """Keys that cut the documents into about equal buckets; at most 100,000 numbers however many documents there are."""
    buckets = min(buckets, 100_000)
    if buckets < 2:
        return []
    found = docs.select(F.percentile_approx(F.col("doc_id").cast("double"), [i / buckets for i in range(1, buckets)], 10 * buckets)).first()[0]
    return sorted(set(found))


def edit_fingerprints(spark: SparkSession, source: str) -> DataFrame:
    """Fingerprints every document and an edited copy, whose last third is replaced by the start of the next document, and
    tells how alike the fingerprint is to the copy's and to the next document's."""
    docs = with_next_document(read_documents(spark, source))
    size = F.length("text")
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - third), F.substring(F.col("next_text"), F.lit(1), third))
    trees = docs.select(
        "doc_id",
        size.cast("long").alias("n_chars"),
        F.sha2(edited, 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("fingerprint"),
        fingerprint(edited).alias("edited_fingerprint"),
        fingerprint(F.col("next_text")).alias("_next"),
    )
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("_next")).alias("near_next"),
    )
