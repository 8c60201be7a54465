"""Ranks, profiles and densities worked by hand on small rows."""

import math

import pytest
from pyspark.sql import functions as F

from churnlens.operators import stats
from churnlens.operators.distributions import density_by_label
from churnlens.operators.ranking import running_start


def test_positions_within_groups(spark):
    rows = spark.range(1000).select(F.when(F.col("id") < 900, "a").otherwise("b").alias("g"), ((F.col("id") * 7919) % 1000).alias("v"))
    got = running_start(rows.repartition(7), ["g"], ["v"], out_col="at").collect()
    for group in ("a", "b"):
        values = sorted(r["v"] for r in got if r["g"] == group)
        assert {r["v"]: r["at"] for r in got if r["g"] == group} == {v: i for i, v in enumerate(values)}


def test_spearman_with_ties(spark):
    # Ranks of x are 2, 2, 2, 4 and those of y 1 to 4: rho is 3 / sqrt(3 * 5). The row with a gap does not count.
    df = spark.createDataFrame([(0, 1.0, 5), (0, 2.0, 5), (0, 3.0, 5), (1, 4.0, 5), (9, None, 5)], "x int, y double, k int")
    got = {(r["col_a"], r["col_b"]): r["rho"] for r in stats.spearman_correlation(df).collect()}
    assert got[("x", "y")] == pytest.approx(3 / math.sqrt(15))
    assert got[("x", "k")] is None and got[("y", "k")] is None


def test_mean_ranks_of_one_common_and_many_rare_values(spark):
    # Four of five values are 0; the others are all different.
    df = spark.range(5000).select(F.when(F.col("id") % 5 > 0, 0.0).otherwise(F.col("id") + 1.0).alias("x"), F.col("id").cast("double").alias("k"))
    ranks = {int(r["k"]) - 1: r["x"] for r in stats.mean_ranks(df, ["x", "k"]).collect()}
    assert ranks == {i: 2000.5 if i % 5 else 4001.0 + i // 5 for i in range(5000)}


def test_approximate_quartiles_are_values_of_the_column(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    r = stats.describe_numeric(df, approx_accuracy=10_000).first()
    assert (r["count"], r["mean"], r["min"], r["p25"], r["p50"], r["p75"], r["max"]) == (4, 4.0, 1.0, 1.0, 2.0, 3.0, 10.0)


def test_density_values_of_a_chosen_column(spark):
    # Two churned customers at 0 and 2, made up for the test.
    df = spark.createDataFrame([("a", 0.0, 1), ("b", 2.0, 1)], "id string, forecast_cons_12m double, churn int")
    got = {r["x"]: r["density"] for r in density_by_label(df, "forecast_cons_12m", points=3).collect()}
    h = math.sqrt(2) * 2**-0.2
    expected = {x: sum(math.exp(-0.5 * ((x - v) / h) ** 2) for v in (0, 2)) / (2 * h * math.sqrt(2 * math.pi)) for x in (0.0, 1.0, 2.0)}
    assert got == pytest.approx(expected)
