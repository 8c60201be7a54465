"""Training shards that all hold the corpus's mixture of sources: proportional stratified interleaving.

Within each source the documents are shuffled by a seeded hash and ranked. Sorting all documents by their fractional
rank, rank over size of the source, interleaves the sources in proportion, and cutting that order into equal runs gives
every shard the same mixture. Each source starts at an offset of its own, so that sources of a few documents spread too. Both orders are taken in hash buckets of bounded size plus running bucket totals, so no
source and no order is ever sorted in one task, and a task that runs again gets the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnlens.operators.ranking import equal_groups
from churnlens.sources.tables import table_path

#: Rows that one bucket holds on average.
BUCKET_ROWS = 20_000


def _position(rows: DataFrame, groups: list[str], place: Column, order: list[str], buckets: int) -> DataFrame:
    """Adds `_position`, the 0-based place of each row within its group, and `_total`, the group's rows.

    `place` rises with the order and lies in [0, 1), spread evenly.
    """
    rows = rows.withColumn("_bucket", F.floor(place * buckets).cast("int"))
    keys = [*groups, "_bucket"]
    counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    # One row per group and bucket: a few thousandths of a percent of the documents.
    earlier = Window.partitionBy(*groups).orderBy("_bucket")
    starts = counts.select(
        *keys,
        (F.sum("_rows").over(earlier) - F.col("_rows")).alias("_start"),
        F.sum("_rows").over(Window.partitionBy(*groups)).alias("_total"),
    )
    local = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn("_local", local)
        .join(starts, keys)
        .withColumn("_position", F.col("_start") + F.col("_local") - 1)
        .drop("_bucket", "_local", "_start")
    )


def assign_shards(docs: DataFrame, shards: int, seed: int = 0, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Puts every document into one of `shards` shards whose row counts differ by at most one.

    Needs `doc_id`, `text` and `source`. Returns `doc_id`, `source`, `size` (UTF-8 bytes of the text plus 1),
    `text_crc32`, `shard`, and `slot`, the place within the shard from 0 on. Every source is spread over all shards in
    proportion. A NULL source is a source of its own, a NULL text is empty, and repeated rows are rows of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        "source",
        # NULL and text must not meet in one stratum, and joins drop NULL keys.
        F.when(F.col("source").isNull(), "-").otherwise(F.concat(F.lit("+"), "source")).alias("_stratum"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    rows = rows.withColumn("_key", F.xxhash64(F.lit(seed), "doc_id", "text_crc32", "size"))
    buckets = 1 + docs.count() // bucket_rows
    shuffled = F.shiftrightunsigned("_key", 11) / F.lit(float(2**53))
    ties = ["_key", "doc_id", "text_crc32", "size"]
    ranked = _position(rows, ["_stratum"], shuffled, ties, buckets)
    # 20 bits, so that the sum stays exact and the fraction below 1.
    offset = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_stratum"), 44) / F.lit(float(2**20))
    mixed = ranked.withColumn("_fraction", (F.col("_position") + offset) / F.col("_total")).drop("_position", "_total")
    placed = _position(mixed.withColumn("_all", F.lit(0)), ["_all"], F.col("_fraction"), ["_fraction", "_stratum", *ties], buckets)
    shard = equal_groups(F.col("_position"), F.col("_total"), shards)
    small, extra = F.floor(F.col("_total") / shards), F.col("_total") % shards
    first = F.col("shard") * small + F.least(F.col("shard"), extra)
    return placed.withColumn("shard", shard).select(
        "doc_id", "source", "size", "text_crc32", "shard", (F.col("_position") - first).cast("long").alias("slot")
    )


def balanced_shards(spark: SparkSession, source: str, shards: int = 8, seed: int = 0) -> DataFrame:
    """Shards of the documents in the folder `source`; their row counts differ by at most one (the law `rows`).

    `grown_shard` is always NULL: another number of shards cuts the order anew.
    """
    docs = spark.read.parquet(table_path(source, "documents")).select("doc_id", "text", "source")
    return assign_shards(docs, shards, seed).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )
