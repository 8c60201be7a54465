"""Retention, the panel of past months, its replay and the effects of features, on made-up customers."""

import datetime as dt
import math

import numpy as np
import pytest
from churnlens.operators.drivers import standardised_odds_ratios
from churnlens.sources.tables import UPDATES_SCHEMA

D, T = dt.date, dt.datetime
CUSTOMER = "id string, date_activ date, channel_sales string, has_gas int, date_end date"


def updates(spark, rows):
    """(id, field, value, changed, arrived)"""
    return spark.createDataFrame([(k, i, f, v, at, arrived) for k, (i, f, v, at, arrived) in enumerate(rows)], UPDATES_SCHEMA)


def test_odds_ratios_are_at_the_minimum(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3)) * [1, 50, 1e-3] + [0, 1e6, 0]
    y = (x[:, 0] + rng.normal(size=300) > 0.5).astype(int)
    rows = spark.createDataFrame([(int(c), *map(float, r), float(r[0]), 7.0) for c, r in zip(y, x)], "churn int, a double, b double, c double, again double, constant double")
    features = ["a", "b", "c", "again", "constant"]
    got = standardised_odds_ratios(rows, features, "churn")
    assert got["constant"] == 1.0 and got["a"] == pytest.approx(got["again"], rel=1e-9) and got["a"] > 1.5
    z = np.column_stack([x, x[:, 0]])
    z = (z - z.mean(0)) / z.std(0)
    w = np.log([got[f] for f in features[:4]])
    # With the intercept that fits them best, the weights leave no slope.
    low, high = -20.0, 20.0
    for _ in range(100):
        b = (low + high) / 2
        p = 1 / (1 + np.exp(-(b + z @ w)))
        low, high = (low, b) if (p - y).sum() > 0 else (b, high)
    assert np.abs(z.T @ (p - y) + w).max() < 1e-7
    assert set(standardised_odds_ratios(rows.where("churn = 1"), features, "churn").values()) == {1.0}
    assert set(standardised_odds_ratios(rows.limit(0), features, "churn").values()) == {1.0}
