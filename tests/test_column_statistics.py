"""Correlations, power transforms, quantiles and profiles against plain calculations."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.operators import preprocess as pre
from churnlens.operators import stats


def dirty_columns(rows=400):
    rng = np.random.default_rng(8)
    table = []
    for i in range(rows):
        x = float(rng.normal())
        rare = i % 50 == 0
        table.append({
            "x": x,
            "near": None if rng.random() < 0.2 else 1e6 + x + 0.1 * float(rng.normal()),
            "far": 1e9 + float(i % 2),
            "same": 7.25,
            "mostly": 0.1 if rare else float(rng.normal()) * 1e5,
            "rare": float(i) if rare else None,
            "none": None,
            "wild": math.nan if i == 3 else math.inf if i == 5 else x * x,
        })
    return table


def test_pairwise_pearson_equals_numpy(spark):
    table = dirty_columns()
    cols = list(table[0])
    df = spark.createDataFrame(table, ", ".join(f"{c} double" for c in cols)).repartition(5)
    got = {(r["col_a"], r["col_b"]): r for r in stats.pairwise_pearson(df, cols).collect()}
    assert len(got) == len(cols) ** 2
    for (a, b), r in got.items():
        pairs = [(row[a], row[b]) for row in table if row[a] is not None and row[b] is not None]
        assert r["n"] == len(pairs)
        if any(not math.isfinite(v) for p in pairs for v in p):
            assert math.isnan(r["r"])
        elif len(pairs) < 2 or len({p[0] for p in pairs}) == 1 or len({p[1] for p in pairs}) == 1:
            assert r["r"] is None, (a, b)
        else:
            assert r["r"] == pytest.approx(np.corrcoef(np.array(pairs).T)[0, 1], abs=1e-9), (a, b)
    # `mostly` holds one value on the few rows that `rare` has, though it varies elsewhere.
    assert got["mostly", "rare"]["r"] is None and got["rare", "mostly"]["r"] is None


def test_pearson_without_rows(spark):
    got = stats.pairwise_pearson(spark.createDataFrame([], "a double, b int"), ["a", "b"]).collect()
    assert [(r["n"], r["r"]) for r in got] == [(0, None)] * 4


def golden_lambda(x, low=-60.0, high=60.0):
    """Maximum-likelihood lambda by plain golden-section search."""

    def score(lam):
        v = pre.yeo_johnson_numpy(x, lam)
        return -len(x) / 2 * math.log(np.var(v)) + (lam - 1) * np.sum(np.sign(x) * np.log1p(np.abs(x)))

    ratio = (math.sqrt(5) - 1) / 2
    while high - low > 1e-9:
        a, b = high - ratio * (high - low), low + ratio * (high - low)
        low, high = (low, b) if score(a) > score(b) else (a, high)
    return (low + high) / 2, score((low + high) / 2)


def test_yeo_johnson_finds_the_maximum_with_few_trials(spark, monkeypatch):
    rng = np.random.default_rng(2)
    table = {
        "lognormal": rng.lognormal(6, 2, 500),
        "with_zeros": np.where(rng.random(500) < 0.7, 0.0, rng.lognormal(5, 1, 500).round()),
        "signed": rng.normal(1, 30, 500) ** 3,
        "narrow": 0.1 + 0.001 * rng.random(500),
        "left_tail": -rng.lognormal(1, 1, 500),
        "constant": np.full(500, 3.0),
    }
    trials = []
    plain = pre._log_likelihoods
    monkeypatch.setattr(pre, "_log_likelihoods", lambda counts, columns, tried: trials.append(sum(map(len, tried.values()))) or plain(counts, columns, tried))
    df = spark.createDataFrame([tuple(map(float, row)) for row in zip(*table.values())], ", ".join(f"{c} double" for c in table))
    got = pre.fit_yeo_johnson(df.withColumn("empty", F.lit(None).cast("double")), [*table, "empty"])
    for c, x in table.items():
        lam, likelihood, n = got[c]
        assert n == 500
        if c == "constant":
            assert lam == 1.0 and math.isnan(likelihood)
            continue
        expected, best = golden_lambda(x, *((-3000, 3000) if c == "narrow" else (-8, 8)))
        # So close together, values fix lambda to four digits only.
        assert lam == pytest.approx(expected, abs=2e-6, rel=1e-4 if c == "narrow" else 0), c
        assert likelihood >= best - 1e-6
    assert got["empty"][0] == 1.0 and got["empty"][2] == 0
    # Five columns with a maximum to find; a grid that narrows in steps needs some two hundred trials for each.
    assert sum(trials) < 5 * 45 and len(trials) < 16, trials


def test_yeo_johnson_needs_few_passes_for_a_column_of_few_values(spark, monkeypatch):
    passes = []
    plain = pre._log_likelihoods
    monkeypatch.setattr(pre, "_log_likelihoods", lambda counts, columns, tried: passes.append(1) or plain(counts, columns, tried))
    # Powers of the contract, nearly all about 44; the few zeros make the likelihood far from a parabola.
    values = np.repeat([0.0, 40.606701, 44.311378, 44.44471, 58.995952], [5, 95, 701, 95, 104])
    lam, likelihood, _ = pre.fit_yeo_johnson(spark.createDataFrame([(float(v),) for v in values], "x double"), ["x"])["x"]
    expected, best = golden_lambda(values, -8, 8)
    assert lam == pytest.approx(expected, abs=2e-6) and likelihood == pytest.approx(best, abs=1e-6)
    assert len(passes) <= 9


@pytest.mark.parametrize("most", [10, 300, 10**6])
def test_quantiles_by_selection_equal_sorting(spark, monkeypatch, most):
    monkeypatch.setattr(stats, "MOST_SORTED", most)
    rng = random.Random(6)
    groups = {
        "spread": [rng.gauss(0, 1e6) for _ in range(3000)],
        "mostly one": [0.0 if rng.random() < 0.9 else rng.random() - 0.5 for _ in range(3000)],
        "one value": [4.0] * 500,
        "single": [1.5],
        "pair": [1.0, 2.0],
        "heavy tail": [math.exp(rng.gauss(0, 9)) for _ in range(2000)],
        "repeats": [float(rng.randint(1, 5)) for _ in range(2000)],
    }
    rows = [("t", g, v) for g, values in groups.items() for v in values] + [("t", "none", None), ("t", "pair", None)]
    rng.shuffle(rows)
    probs = {"lowest": 0.0, "p05": 0.05, "p50": 0.5, "p75": 0.75, "p99": 0.99, "highest": 1.0}
    df = spark.createDataFrame(rows, "table_name string, column string, value double").repartition(7)
    got = {r["column"]: r for r in stats.exact_quantiles(df, ["table_name", "column"], probs).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        for name, p in probs.items():
            assert got[g][name] == pytest.approx(np.quantile(values, p), rel=1e-12, abs=1e-12), (g, name)


def test_merged_table_profile_has_every_column(spark, sf0001):
    from churnlens.plans.quality import merged_table_profile

    got = {r["column"]: r for r in merged_table_profile(spark, sf0001).collect()}
    assert len(got) == 66 and got["month_year"]["data_type"] == "date"
    assert got["id"]["non_null"] == got["id"]["distinct"] > 0 and got["mean_3m_price_p1"]["distinct"] is None
