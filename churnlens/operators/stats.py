"""Column statistics: summaries, exact and approximate quantiles, skewness and correlations.

Column-wise statistics work on a long form (one row per column and value), so one aggregate
serves every column and the number of jobs does not grow with the number of columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.numeric import bias_adjusted_skewness, pearson_from_moments
from churnlens.operators.arrays import sum_arrays
from churnlens.operators.ranking import running_start
from churnlens.sources.workspace import cut_lineage

NUMERIC_TYPES = (T.IntegerType, T.LongType, T.DoubleType)


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of type int, bigint or double, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def to_long(df: DataFrame, cols: list[str], value_type: str = "double", ids: list[str] | None = None) -> DataFrame:
    """One row per input row and column: (ids..., column, value)."""
    return df.select(*(ids or []), *[F.col(c).cast(value_type).alias(c) for c in cols]).unpivot(
        ids or [], cols, "column", "value"
    )


#: Values that are sorted to find one quantile; steps of the sketch that narrows the search down to them.
MOST_SORTED, SKETCH_STEPS = 20_000, 128


@dataclass
class _Search:
    """A quantile's order statistics number ``first`` and ``last`` (from 0) lie between ``low`` and ``high``."""

    group: tuple
    name: str
    first: int
    last: int
    fraction: float
    low: float
    high: float
    inside: int


def _group_schema(values: DataFrame, group_cols: list[str]) -> str:
    return ", ".join(f"{c} {values.schema[c].dataType.simpleString()}" for c in group_cols)


def _narrow(values: DataFrame, group_cols: list[str], searches: list[_Search]) -> None:
    """One pass that brings ``low`` and ``high`` of every search closer together.

    Counts how many values lie below and inside each interval, and sketches those inside. The sketch's rank error is a small
    part of one of its steps, so a step to spare on either side keeps the order statistics between the new ends.
    """
    steps = [i / SKETCH_STEPS for i in range(SKETCH_STEPS + 1)]
    inside = F.when(F.col("value") >= F.col("_low"), F.col("value"))
    found = _with_searches(values, group_cols, searches).groupBy("_number").agg(
        F.count("*").alias("n"), F.count(inside).alias("inside"), F.percentile_approx(inside, steps, 100 * SKETCH_STEPS).alias("ends")
    )
    for r in found.collect():
        search, below = searches[r["_number"]], r["n"] - r["inside"]
        start = (search.first - below) * SKETCH_STEPS // r["inside"] - 1
        stop = -(-(search.last + 1 - below) * SKETCH_STEPS // r["inside"]) + 1
        if start > 0:
            search.low = r["ends"][start]
        if stop < SKETCH_STEPS:
            search.high = r["ends"][stop]
        # Ties may keep all values inside; they are one row each when it comes to sorting.
        search.inside = r["inside"] * (min(stop, SKETCH_STEPS) - max(start, 0)) // SKETCH_STEPS


def _with_searches(values: DataFrame, group_cols: list[str], searches: list[_Search]) -> DataFrame:
    """Each value with every search of its group that it does not exceed; a handful of searches per column is broadcast."""
    rows = [(*s.group, i, s.low, s.high) for i, s in enumerate(searches)]
    table = values.sparkSession.createDataFrame(rows, f"{_group_schema(values, group_cols)}, _number int, _low double, _high double")
    return values.join(F.broadcast(table), group_cols).where(F.col("value") <= F.col("_high"))


def exact_quantiles(long: DataFrame, group_cols: list[str], probs: dict[str, float]) -> DataFrame:
    """Quantiles by linear interpolation between order statistics at zero-based position q(n - 1).

    Distributed selection: passes over the values narrow an interval around each quantile, about fiftyfold each, and only the
    values left inside are counted by value and sorted. NULL values are skipped; a group without others has no row.
    """
    values = long.select(*group_cols, F.col("value").cast("double").alias("value")).where("value IS NOT NULL")
    searches = []
    # One row per group, that is per column profiled.
    for r in values.groupBy(*group_cols).agg(F.count("*").alias("_n"), F.min("value").alias("_min"), F.max("value").alias("_max")).collect():
        for name, p in probs.items():
            place = p * (r["_n"] - 1)
            first = math.floor(place)
            searches.append(_Search(tuple(r[c] for c in group_cols), name, first, math.ceil(place), place - first, r["_min"], r["_max"], r["_n"]))
    open_searches = [s for s in searches if s.inside > MOST_SORTED]
    while open_searches:
        before = {id(s): s.inside for s in open_searches}
        _narrow(values, group_cols, open_searches)
        open_searches = [s for s in open_searches if MOST_SORTED < s.inside < before[id(s)]]

    # Values below an interval only count; they share the NULL key, which sorts first.
    key = F.when(F.col("value") >= F.col("_low"), F.col("value")).alias("value")
    counts = _with_searches(values, group_cols, searches).groupBy("_number", key).agg(F.count("*").alias("_c"))
    end = F.sum("_c").over(Window.partitionBy("_number").orderBy(F.asc_nulls_first("value")))
    places = values.sparkSession.createDataFrame(
        [(*s.group, i, s.name, s.first, s.last, s.fraction) for i, s in enumerate(searches)],
        f"{_group_schema(values, group_cols)}, _number int, _name string, _first bigint, _last bigint, _fraction double",
    )
    placed = counts.withColumn("_end", end).join(F.broadcast(places), "_number")

    def at(place: str) -> Column:
        return F.max(F.when((F.col("_end") - F.col("_c") <= F.col(place)) & (F.col(place) < F.col("_end")), F.col("value")))

    low, high = at("_first"), at("_last")
    quantile = placed.groupBy(*group_cols, "_name").agg((low + (high - low) * F.max("_fraction")).alias("_q"))
    return quantile.groupBy(*group_cols).agg(*[F.max(F.when(F.col("_name") == name, F.col("_q"))).alias(name) for name in probs])


QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def describe_numeric(customers: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric column.

    Exact quartiles interpolate between order statistics. With ``approx_accuracy`` they come from
    ``percentile_approx`` instead: an actual value of the column within rows / accuracy ranks.
    """
    cols = numeric_columns(customers)
    long = to_long(customers, cols)
    basic = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        *(
            [F.percentile_approx("value", list(QUARTILES.values()), approx_accuracy).alias("_q")]
            if approx_accuracy
            else []
        ),
    )
    if approx_accuracy:
        out = basic.select("*", *[F.col("_q")[i].alias(n) for i, n in enumerate(QUARTILES)]).drop("_q")
    else:
        out = basic.join(exact_quantiles(long, ["column"], QUARTILES), "column", "left")
    return out.select("column", "count", "mean", "std", "min", "p25", "p50", "p75", "max")


def column_skewness(customers: DataFrame) -> DataFrame:
    """Bias-adjusted skewness of every numeric column; NULL below 3 values, 0 when constant."""
    long = to_long(customers, numeric_columns(customers))
    agg = long.groupBy("column").agg(
        F.count("value").alias("n"),
        F.skewness("value").alias("_g1"),
        (F.min("value") == F.max("value")).alias("_const"),
    )
    return agg.select("column", "n", bias_adjusted_skewness(F.col("_g1"), F.col("n"), F.col("_const")).alias("skewness"))


def _co_moments(values: DataFrame) -> np.ndarray:
    """Sums over the rows for every ordered pair (i, j) of columns, as five square matrices.

    Rows count where both columns are present: how many there are, the sums of x_i, of x_i squared and of x_i x_j, and how
    many x_i are not finite. x is the distance from the column's mean, or from its only value, which keeps the sums exact enough.
    """
    cols = values.columns
    ends = values.agg(*[f(c).alias(f"{f.__name__}_{c}") for f in (F.avg, F.min, F.max) for c in cols]).first()
    means = [ends[f"min_{c}"] if ends[f"min_{c}"] == ends[f"max_{c}"] else ends[f"avg_{c}"] for c in cols]
    shift = np.array([m if m is not None and math.isfinite(m) else 0.0 for m in means])

    def sums(part: pa.RecordBatch) -> np.ndarray:
        present = np.column_stack([c.is_valid().to_numpy(zero_copy_only=False) for c in part.columns]).astype(float)
        x = np.where(present > 0, np.column_stack([c.to_numpy(zero_copy_only=False) for c in part.columns]) - shift, 0.0)
        wild = ~np.isfinite(x)
        x[wild] = 0.0
        return np.array([present.T @ present, x.T @ present, (x * x).T @ present, x.T @ x, wild.T.astype(float) @ present])

    total = sum_arrays(values, sums)
    return np.zeros((5, len(cols), len(cols))) if total is None else total


def _pearson_of_pairs(values: DataFrame, pairs: list[tuple[int, int]]) -> dict[tuple[int, int], float | None]:
    """Pearson r of single pairs of columns, by running moments: exact where one column hardly varies on the common rows."""
    sides = [F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"), F.col(values.columns[i]).alias("x"), F.col(values.columns[j]).alias("y")) for i, j in pairs]
    rows = values.select(F.explode(F.array(*sides)).alias("p")).select("p.*").where("x IS NOT NULL AND y IS NOT NULL")
    moments = [F.regr_sxy("y", "x"), F.regr_sxx("y", "x"), F.regr_syy("y", "x"), F.count("*")]
    return {(r["i"], r["j"]): r["r"] for r in rows.groupBy("i", "j").agg(pearson_from_moments(*moments).alias("r")).collect()}


# Below this share of the squares about the mean, a pair's own variance has lost too many digits.
_LOST_DIGITS = 1e-8


def pairwise_pearson(df: DataFrame, cols: list[str], both_orders: bool = True) -> DataFrame:
    """Pearson r of every pair of columns over the rows where both are present.

    Tasks multiply whole blocks of rows, so the work per row is one matrix product and each task sends a few small matrices.
    Pairs on whose common rows a column hardly varies are computed again one by one. Returns (col_a, col_b, pos_a, pos_b, n,
    r) with pos the 0-based column position; the diagonal is included. r is NULL below two rows and for a constant side.
    """
    values = df.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    n, x, xx, xy, wild = _co_moments(values)
    with np.errstate(divide="ignore", invalid="ignore"):
        own = xx - x * x / n  # squares of i about its mean on the rows shared with j
        r = (xy - x * x.T / n) / np.sqrt(own * own.T)
    constant = (xx == 0) | (xx.T == 0)
    doubtful = (n >= 2) & ~constant & ((own <= _LOST_DIGITS * xx) | (own <= _LOST_DIGITS * xx).T) & (wild + wild.T == 0)
    again = [(int(i), int(j)) for i, j in np.argwhere(doubtful) if i <= j]
    exact = _pearson_of_pairs(values, again) if again else {}
    rows = []
    for i in range(len(cols)):
        for j in range(0 if both_orders else i, len(cols)):
            if wild[i, j] + wild[j, i]:
                value = math.nan
            elif doubtful[i, j]:
                value = exact[min(i, j), max(i, j)]
            else:
                value = None if n[i, j] < 2 or constant[i, j] else 1.0 if i == j else float(r[i, j])
            rows.append((cols[i], cols[j], i, j, int(n[i, j]), value))
    # One row per pair of columns.
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, pos_a int, pos_b int, n bigint, r double")


def correlation_matrix(df: DataFrame) -> DataFrame:
    """Pearson r of every ordered pair of numeric columns, diagonal included."""
    return pairwise_pearson(df, numeric_columns(df)).select("col_a", "col_b", "n", "r")


def correlated_pairs(df: DataFrame, cols: list[str], threshold: float = 0.9) -> DataFrame:
    """Pairs with |r| strictly above ``threshold``, once each: the later column first."""
    pairs = pairwise_pearson(df, cols, both_orders=False).where(
        (F.col("pos_a") != F.col("pos_b")) & (F.abs("r") > threshold)
    )
    return pairs.select(F.col("col_b").alias("column_1"), F.col("col_a").alias("column_2"), "r")


def mean_ranks(df: DataFrame, cols: list[str]) -> DataFrame:
    """The columns with each value replaced by its 1-based mean rank; the values must not be NULL.

    Distinct values are ranked by their counts, so ties never meet in one task. Values that hold a
    thousandth of the rows or more, at most 1,000 per column, get their rank by broadcast; the rest by a join.
    """
    rows = cut_lineage(df.select(*cols).withColumn("_row", F.monotonically_increasing_id()))
    long = to_long(rows, cols, ids=["_row"])
    counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("_c"))
    placed = running_start(counts, ["column"], ["value"], weight=F.col("_c"), out_col="_s")
    ranks = cut_lineage(placed.select("column", "value", "_c", (F.col("_s") + (F.col("_c") + 1) / 2).alias("_rank")))
    frequent = F.col("_c") * 1000 >= rows.count()
    common = ranks.where(frequent).select("column", "value", F.col("_rank").alias("_common"))
    marked = long.join(F.broadcast(common), ["column", "value"], "left")
    known = marked.where(F.col("_common").isNotNull()).select("_row", "column", F.col("_common").alias("_rank"))
    rare = marked.where(F.col("_common").isNull()).join(ranks.where(~frequent), ["column", "value"]).select("_row", "column", "_rank")
    wide = known.unionByName(rare).groupBy("_row").agg(*[F.max(F.when(F.col("column") == c, F.col("_rank"))).alias(c) for c in cols])
    return wide.drop("_row")


def spearman_correlation(customers: DataFrame) -> DataFrame:
    """Spearman rho of every pair of numeric columns (col_a before col_b) over complete rows.

    Ties share their mean rank. A constant column gives NULL.
    """
    cols = numeric_columns(customers)
    complete = customers.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop("any")
    vec = VectorAssembler(inputCols=cols, outputCol="_f").transform(mean_ranks(complete, cols)).select("_f")
    spark: SparkSession = customers.sparkSession
    rows = []
    if vec.limit(1).count() > 0:
        # The result is a cols x cols matrix: its size is fixed by the schema, not the data.
        m = Correlation.corr(vec, "_f", "pearson").head()[0].toArray()
        for a in range(len(cols)):
            for b in range(a + 1, len(cols)):
                v = float(m[a, b])
                rows.append((cols[a], cols[b], None if v != v else v))
    else:
        rows = [(cols[a], cols[b], None) for a in range(len(cols)) for b in range(a + 1, len(cols))]
    return spark.createDataFrame(rows, "col_a string, col_b string, rho double")


def cramers_v(customers: DataFrame, cols: list[str]) -> DataFrame:
    """Uncorrected Cramer's V of each pair of categorical columns, over rows where both are present.

    chi2 = n * (sum over observed cells of O^2 / (row total * column total) - 1), so empty cells
    need no enumeration.
    """
    text = customers.select(*[F.col(c).cast("string").alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    exploded = text.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(a).alias("x"), F.col(b).alias("y")) for a, b in pairs]
            )
        ).alias("p")
    ).select("p.*").where(F.col("x").isNotNull() & F.col("y").isNotNull())
    cells = exploded.groupBy("col_a", "col_b", "x", "y").agg(F.count(F.lit(1)).alias("o"))
    pair = Window.partitionBy("col_a", "col_b")
    cells = cells.withColumns(
        {
            "rt": F.sum("o").over(Window.partitionBy("col_a", "col_b", "x")),
            "ct": F.sum("o").over(Window.partitionBy("col_a", "col_b", "y")),
            "n": F.sum("o").over(pair),
        }
    )
    per_pair = cells.groupBy("col_a", "col_b").agg(
        F.first("n").alias("n"),
        F.sum(F.col("o") / F.col("rt") * (F.col("o") / F.col("ct"))).alias("s"),
        F.count_distinct("x").alias("r"),
        F.count_distinct("y").alias("c"),
    )
    k = F.least("r", "c")
    v = F.when(k >= 2, F.sqrt(F.greatest(F.col("n") * (F.col("s") - 1), F.lit(0.0)) / (F.col("n") * (k - 1))))
    names = customers.sparkSession.createDataFrame(pairs, "col_a string, col_b string")
    return names.join(per_pair, ["col_a", "col_b"], "left").select(
        "col_a", "col_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), v.alias("v")
    )


def column_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Position, stored type and non-null count of every column; one wide aggregate per table."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns])
        types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        long = counts.unpivot([], df.columns, "column", "non_null")
        meta = df.sparkSession.createDataFrame(
            [(name, i + 1, c, types[c]) for i, c in enumerate(df.columns)],
            "table_name string, position int, column string, data_type string",
        )
        parts.append(meta.join(F.broadcast(long), "column").select("table_name", "position", "column", "data_type", "non_null"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
