"""How consumption is spread within each churn class: 2-D bin counts and smoothed densities.

Both read one customer per id and only a handful of numbers reach the driver: the value ranges
that fix the bin edges and the grid, which are one aggregate row. Per-class bandwidths join back on
the label. The density expands each distinct value into one kernel term per grid point, and the partial aggregate combines the terms before the shuffle, so only
partitions x classes x points partial sums cross the network.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.operators.customers import distinct_customers

DEFAULT_BINS = 20
GRID_POINTS = 100


def _bin(v: Column, lo: float | None, hi: float | None, bins: int) -> Column:
    """1-based equal-width bin of ``v`` over [lo, hi]; the maximum falls in the last bin and a
    constant column in bin 1."""
    if lo is None or hi is None:
        return F.lit(None).cast("int")
    if lo == hi:
        return F.lit(1)
    width = (hi - lo) / bins
    raw = F.floor((v - F.lit(lo)) / F.lit(width)) + 1
    return F.when(v == F.lit(hi), F.lit(bins)).otherwise(F.least(raw, F.lit(bins))).cast("int")


def scatter_by_label(client: DataFrame, bins: int = DEFAULT_BINS, x: str = "cons_12m", y: str = "forecast_cons_12m") -> DataFrame:
    """Customers per churn class and pair of equal-width bins of ``x`` and ``y``; empty cells are
    left out."""
    rows = (
        distinct_customers(client)
        .where(F.col("churn").isNotNull() & F.col(x).isNotNull() & F.col(y).isNotNull())
        .select(F.col("churn").cast("int").alias("churn"), F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    )
    r = rows.agg(F.min("_x").alias("xl"), F.max("_x").alias("xh"), F.min("_y").alias("yl"), F.max("_y").alias("yh")).first()
    return (
        rows.select(
            "churn",
            _bin(F.col("_x"), r["xl"], r["xh"], bins).alias("x_bin"),
            _bin(F.col("_y"), r["yl"], r["yh"], bins).alias("y_bin"),
        )
        .groupBy("churn", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def density_by_label(client: DataFrame, column: str = "cons_12m", points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density of ``column`` per churn class on an even grid over its range.

    Each class uses the bandwidth h = s * n^(-1/5) (s the sample standard deviation of its n
    values) and its density is scaled by its share of all customers, so the class curves add up to
    the density of the whole population. The density is NULL where h is 0 or undefined.
    """
    rows = (
        distinct_customers(client)
        .where(F.col("churn").isNotNull() & F.col(column).isNotNull())
        .select(F.col("churn").cast("int").alias("churn"), F.col(column).cast("double").alias("_v"))
        .where(F.abs("_v") < float("inf"))
    )
    classes = rows.groupBy("churn").agg(
        (F.stddev_samp("_v") * F.pow(F.count(F.lit(1)).cast("double"), F.lit(-0.2))).alias("_h")
    )
    g = rows.agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi")).first()
    lo, hi, total = g["lo"], g["hi"], g["n"]
    point = F.col("point")
    if lo is None:
        grid_x = F.lit(None).cast("double")
    else:
        step = (hi - lo) / (points - 1) if points > 1 else 0.0
        grid_x = F.when(point == points, F.lit(hi)).otherwise(F.lit(lo) + (point - 1).cast("double") * F.lit(step))
    h = F.col("_h")
    kernel = F.when(h > 0, F.col("_n") * F.exp(F.lit(-0.5) * F.pow((F.col("x") - F.col("_v")) / h, 2)))
    # The class bandwidths are one row per label value; the join is left to the planner, which
    # broadcasts it by its measured size.
    terms = (
        rows.groupBy("churn", "_v").agg(F.count("*").alias("_n"))
        .join(classes, "churn")
        .select("churn", "_v", "_n", "_h", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point"))
        .withColumn("x", grid_x)
    )
    sums = terms.groupBy("churn", "_h", "point").agg(F.sum(kernel).alias("_k"))
    norm = F.lit(1.0 / (math.sqrt(2.0 * math.pi) * (total or 1)))
    return sums.select(
        "churn",
        F.col("point").cast("int").alias("point"),
        grid_x.alias("x"),
        F.when(h > 0, F.col("_k") * norm / h).alias("density"),
    )


def joint_densities(client: DataFrame, axes: tuple[str, str] = ("cons_12m", "forecast_cons_12m"), points: int = GRID_POINTS) -> DataFrame:
    """``density_by_label`` along both axes of the consumption plot; a density below 1e-300 counts as 0."""
    sides = [density_by_label(client, axis, points).select(F.lit(axis).alias("axis"), "churn", "point", "x", "density") for axis in axes]
    return sides[0].unionByName(sides[1]).withColumn("density", F.when(F.col("density") < 1e-300, 0.0).otherwise(F.col("density")))


# Reference SQL (DuckDB, over the raw table as a view named client_data) for the queries above.
def _bin_sql(v: str, lo: str, hi: str, bins: int) -> str:
    return (
        f"CASE WHEN {lo} = {hi} THEN 1 WHEN {v} = {hi} THEN {bins} "
        f"ELSE least(floor(({v} - {lo}) / (({hi} - {lo}) / {bins})) + 1, {bins}) END::INTEGER"
    )


SCATTER_BY_LABEL_SQL = f"""
WITH r AS (SELECT churn::INTEGER AS churn, cons_12m::DOUBLE AS x, forecast_cons_12m::DOUBLE AS y
           FROM (SELECT DISTINCT * FROM client_data) c
           WHERE churn IS NOT NULL AND cons_12m IS NOT NULL AND forecast_cons_12m IS NOT NULL),
     b AS (SELECT min(x) AS xl, max(x) AS xh, min(y) AS yl, max(y) AS yh FROM r)
SELECT churn, {_bin_sql('x', 'xl', 'xh', DEFAULT_BINS)} AS x_bin, {_bin_sql('y', 'yl', 'yh', DEFAULT_BINS)} AS y_bin,
       count(*)::BIGINT AS customers
FROM r, b GROUP BY ALL
"""

DENSITY_BY_LABEL_SQL = f"""
WITH r AS (SELECT churn::INTEGER AS churn, cons_12m::DOUBLE AS v FROM (SELECT DISTINCT * FROM client_data) c
           WHERE churn IS NOT NULL AND cons_12m IS NOT NULL),
     g AS (SELECT count(*) AS n, min(v) AS lo, max(v) AS hi FROM r),
     s AS (SELECT churn, stddev_samp(v) * pow(count(*), -0.2) AS h FROM r GROUP BY churn),
     grid AS (SELECT p.point, CASE WHEN p.point = {GRID_POINTS} THEN hi ELSE lo + (p.point - 1) * ((hi - lo) / {GRID_POINTS - 1}) END AS x
              FROM (SELECT unnest(range(1, {GRID_POINTS + 1})) AS point) p, g)
SELECT s.churn, grid.point::INTEGER AS point, grid.x,
       CASE WHEN s.h > 0 THEN sum(CASE WHEN s.h > 0 THEN exp(-0.5 * pow((grid.x - r.v) / s.h, 2)) END)
                              / (sqrt(2 * pi()) * any_value(g.n) * s.h) END AS density
FROM s JOIN r USING (churn), grid, g
GROUP BY s.churn, grid.point, grid.x, s.h
"""

FORECAST_DENSITY_BY_LABEL_SQL = DENSITY_BY_LABEL_SQL.replace("cons_12m", "forecast_cons_12m")

CONSUMPTION_JOINT_PLOT_SQL = " UNION ALL ".join(
    f"SELECT '{axis}' AS axis, churn, point, x, CASE WHEN density < 1e-300 THEN 0 ELSE density END AS density FROM ({sql}) {axis}"
    for axis, sql in [("cons_12m", DENSITY_BY_LABEL_SQL), ("forecast_cons_12m", FORECAST_DENSITY_BY_LABEL_SQL)]
)
