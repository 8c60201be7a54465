"""Model invariants: probabilities and importances, a planted signal, save and reload."""

import numpy as np
import pandas as pd
import pytest
from churnlens.operators import preprocess as pre


def made_up_customers(spark, n=400, signal=True):
    # Made-up customers: the label follows one feature when signal is True, else it is noise.
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        x = float(rng.normal())
        label = int(x > 0.8) if signal else int(rng.random() < 0.2)
        row = {
            "id": f"{i:032x}",
            "churn": label,
            "channel_sales": ["a", "b", "c"][i % 3],
            "origin_up": ["p", "q"][i % 2],
            "signal": x,
            "noise": float(rng.normal()),
        }
        for c in pre.SKEWED_COLUMNS:
            row[c] = float(rng.lognormal(2, 1))
        rows.append(row)
    return spark.createDataFrame(rows)


FEATURES = ["signal", "noise", *pre.SKEWED_COLUMNS, "channel_sales_encoded", "origin_up_encoded"]


class CountingForest:
    """A forest that notes how many rows it is fitted on."""

    def __init__(self, forest, fitted):
        self.forest, self.fitted = forest, fitted

    def fit(self, rows):
        self.fitted.append(rows.count())
        return self.forest.fit(rows)


def test_price_ablation_splits_the_features(spark, sf0001):
    from churnlens.plans.modelling import price_driver_ablation

    got = {r["feature_set"]: r for r in price_driver_ablation(spark, sf0001, "2016-01-01", trees=3).collect()}
    assert {name: r["features"] for name, r in got.items()} == {"all": 68, "without_price": 21, "price_only": 47}
    assert len({(r["test_customers"], r["majority_rate"]) for r in got.values()}) == 1
    assert all(0 <= r["accuracy"] <= 1 and (r["auc"] is None or 0 <= r["auc"] <= 1) for r in got.values())
