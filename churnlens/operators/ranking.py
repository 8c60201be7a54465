"""Positions in a global order without sending a group to one task.

A window ordered over a whole table, or over a group as large as a churn class, sorts every row in
one task. Here the rows are range-partitioned on the group and order keys instead. Each partition
ranks its own rows, and a small table of per-partition totals (partitions x groups rows) gives each
partition its offset. The result is exact, and the work stays spread over the cluster.

Range bounds come from a sample of the input, and an input whose row order is not fixed (the output
of a shuffle) can give other bounds each time it is read. The locally ranked rows are therefore stored
once in the checkpoint folder, so the totals and the positions come from the same range split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.sources.workspace import cut_lineage


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_start(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str | Column],
    weight: Column | None = None,
    out_col: str = "_start",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``out_col``: the total weight of the rows before each row within its group.

    With no weight every row weighs 1, so ``out_col`` is the 0-based position. The order columns
    must order the rows of a group totally, or positions among ties are arbitrary.
    """
    n = partitions or _partitions(df)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = (
        df.repartitionByRange(n, *[F.col(c) for c in group_cols], *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_w", weight if weight is not None else F.lit(1))
    )
    if weight is None:
        # The low bits of these ids number the rows of a partition in its sorted order, without another shuffle.
        place = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
        ranged = ranged.sortWithinPartitions(*[F.col(c) for c in group_cols], *order).withColumn("_local", place)
    else:
        before = Window.partitionBy("_part", *group_cols).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        ranged = ranged.withColumn("_local", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    ranged = cut_lineage(ranged)
    totals = ranged.groupBy("_part", *group_cols).agg(F.sum("_w").alias("_tot"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*group_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("_tot").over(earlier), F.lit(0)) - F.col("_first")
    offsets = totals.withColumn("_off", offset).drop("_tot", "_first")
    # offsets has at most partitions x groups rows, so it is broadcast.
    joined = ranged.join(F.broadcast(offsets), ["_part", *group_cols], "inner")
    return joined.withColumn(out_col, F.col("_off") + F.col("_local")).drop("_part", "_w", "_local", "_off")


def equal_groups(position: Column, size: Column, groups: int) -> Column:
    """0-based group of a 0-based position when ``size`` rows are cut into ``groups`` contiguous
    groups whose sizes differ by at most one, larger groups first."""
    q = F.floor(size / groups)
    m = size - q * groups
    return (
        F.when(position < m * (q + 1), F.floor(position / (q + 1)))
        .otherwise(F.floor((position - m) / F.when(q > 0, q)))
        .cast("int")
    )
