"""Properties that hold for any input: ranking, splits, folds and the power transform."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from churnlens.operators import preprocess as pre
from churnlens.operators.ranking import equal_groups, running_start


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-50, 50)), min_size=1, max_size=60, unique=True))
def test_running_start_equals_sorted_positions(spark, pairs):
    df = spark.createDataFrame(pairs, "g int, v int")
    got = {(r["g"], r["v"]): r["_start"] for r in running_start(df, ["g"], ["v"], partitions=3).collect()}
    for g in {p[0] for p in pairs}:
        values = sorted(v for gg, v in pairs if gg == g)
        for pos, v in enumerate(values):
            assert got[(g, v)] == pos


def test_running_start_on_shuffled_input_is_a_permutation(spark):
    # The input is the output of a shuffle, whose row order can change between reads.
    df = (
        spark.range(20000, numPartitions=8)
        .select(((F.col("id") * 7919) % 20000).alias("k"), (F.col("id") % 3).alias("g"))
        .groupBy("k")
        .agg(F.max("g").alias("g"))
    )
    ranked = running_start(df, [], ["g", "k"], out_col="_pos", partitions=13)
    rows = sorted((r["g"], r["k"], r["_pos"]) for r in ranked.collect())
    assert [p for _, _, p in rows] == list(range(20000))


@pytest.mark.parametrize("n", [0, 1, 4, 5, 7, 23])
def test_equal_groups_matches_ntile(spark, n):
    df = spark.range(n).select(F.col("id").alias("pos"))
    got = [r[0] for r in df.select(equal_groups(F.col("pos"), F.lit(n), 5)).orderBy("pos").collect()] if n else []
    expected = [r[0] - 1 for r in spark.range(n).selectExpr("ntile(5) over (order by id)").collect()] if n else []
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.floats(-1e3, 1e3), min_size=2, max_size=30), st.floats(-3, 5))
def test_yeo_johnson_monotone_and_matches_numpy(spark, xs, lam):
    xs = sorted(xs)
    df = spark.createDataFrame([(float(x),) for x in xs], "x double")
    got = [r[0] for r in df.select(pre.yeo_johnson(F.col("x"), lam)).collect()]
    want = pre.yeo_johnson_numpy(np.array(xs), lam)
    for g, w in zip(got, want):
        assert g == pytest.approx(w, rel=1e-9, abs=1e-9)
    assert all(a <= b for a, b in zip(got, got[1:]))
    ident = [r[0] for r in df.select(pre.yeo_johnson(F.col("x"), 1.0)).collect()]
    assert ident == pytest.approx(xs)


def test_yeo_johnson_fit_matches_numpy_search(spark):
    rng = np.random.default_rng(7)
    x = np.concatenate([rng.lognormal(3, 1.2, 300), rng.normal(-2, 1, 20)])
    df = spark.createDataFrame([(float(v),) for v in x], "x double")
    lam, ll, n = pre.fit_yeo_johnson(df, ["x"])["x"]

    def loglik(lmb):
        psi = pre.yeo_johnson_numpy(x, lmb)
        return -len(x) / 2 * np.log(psi.var()) + (lmb - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))

    grid = np.linspace(lam - 0.05, lam + 0.05, 201)
    best = grid[np.argmax([loglik(g) for g in grid])]
    assert n == len(x)
    assert lam == pytest.approx(best, abs=1e-3)
    assert ll == pytest.approx(loglik(lam), rel=1e-9)
    const = spark.createDataFrame([(5.0,)] * 10, "x double")
    assert pre.fit_yeo_johnson(const, ["x"])["x"][0] == 1.0
