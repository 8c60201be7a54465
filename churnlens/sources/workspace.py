"""Where derived tables, models and stream state are written.

Outputs live under the shared folder the cluster names in ``spark.checkpoint.dir``, so that every
executor can read them and they survive the loss of any one machine. Each input folder gets its own
sub-folder, keyed by a hash of its path.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

#: Whether a query's shuffle files are removed as soon as it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``; an error when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a folder that every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def dataset_key(source: str) -> str:
    """Short stable key for an input folder."""
    return hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, source: str, *parts: str) -> str:
    """Folder for a derived table of the inputs at ``source``."""
    return "/".join([checkpoint_root(spark), "churnlens", dataset_key(source), *parts])


def write_table(df: DataFrame, path: str) -> None:
    """Writes ``df`` as Parquet at ``path``, replacing an earlier version of the same table."""
    df.write.mode("overwrite").parquet(path)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` and returns it read back, so later work starts from the stored rows."""
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialises ``df`` in the shared checkpoint folder and drops its lineage.

    The shuffle files behind it go at once. Otherwise they would stay until the driver happens to collect its garbage, and
    the disks of a job in many steps would hold the files of all of them.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        # A DataFrame of its own, as the setting counts when one is made.
        return df.select("*").checkpoint(eager=True)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
