"""Stage tables that are reused while their inputs are unchanged.

A stage is stored in a folder named after a fingerprint of its inputs and parameters, then marked finished. A later run
with the same fingerprint reads the stored table. Runs with other inputs write elsewhere, so none can return another's
rows, and a stage left half written has no marker and is computed again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.tables import table_path

MARKER = "_stage_done"


def input_fingerprint(spark: SparkSession, source: str, tables: list[str], **params) -> str:
    """Hash of the input files (path, size and time of change, on any file system) and params.

    The file list is reduced to a count and a sum of hashes on the cluster.
    """
    entries = []
    for t in tables:
        files = spark.read.format("binaryFile").load(table_path(source, t)).select("path", "length", "modificationTime")
        mark = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
        entries.append([t, *map(str, files.agg(F.count("*"), F.sum(mark)).first())])
    blob = json.dumps({"files": entries, "params": {k: str(v) for k, v in sorted(params.items())}}, sort_keys=True)
    return hashlib.sha256(blob.encode("utf-8")).hexdigest()


def stage_path(path: str, fingerprint: str) -> str:
    """Where the stage ``path`` is stored for these inputs."""
    return f"{path}/{hashlib.sha256(fingerprint.encode('utf-8')).hexdigest()[:20]}"


def is_finished(spark: SparkSession, path: str) -> bool:
    try:
        return spark.read.json(f"{path}{MARKER}").first() is not None
    except AnalysisException:
        return False


def mark_finished(spark: SparkSession, path: str, fingerprint: str) -> None:
    spark.range(1, numPartitions=1).select(F.lit(fingerprint).alias("fingerprint")).write.mode("overwrite").json(f"{path}{MARKER}")


def staged_table(spark: SparkSession, path: str, fingerprint: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The stage's table if it was finished with ``fingerprint``; else builds, writes and marks it."""
    stored = stage_path(path, fingerprint)
    if not is_finished(spark, stored):
        build().write.mode("overwrite").parquet(stored)
        mark_finished(spark, stored, fingerprint)
    return spark.read.parquet(stored)


def staged_value(spark: SparkSession, path: str, fingerprint: str, build: Callable[[str], None], load: Callable[[str], object]):
    """Like ``staged_table`` for anything with its own writer, such as a saved model; both get the path."""
    stored = stage_path(path, fingerprint)
    if not is_finished(spark, stored):
        build(stored)
        mark_finished(spark, stored, fingerprint)
    return load(stored)
