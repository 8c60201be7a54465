"""Which way and how strongly each feature moves the odds of a class, all others held equal."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.operators.arrays import sum_arrays

#: A feature whose population standard deviation is below this counts as constant.
LEAST_DEVIATION = 1e-9
#: The fit ends when no weight moves by more than the first, or by less than the second without halving: then only the
#: rounding of very long sums is left.
TOLERANCE, NEARLY = 1e-10, 1e-4


def standardised_odds_ratios(rows: DataFrame, features: list[str], label: str, penalty: float = 1.0) -> dict[str, float]:
    """The factor on the odds of ``label`` = 1 for one standard deviation more of each feature.

    A logistic regression on standardised features, with half the sum of squared weights times ``penalty`` added to the
    total loss; the intercept carries none. Its minimum is unique, and Newton's method finds it in a few passes over the rows,
    to which every task adds one matrix of the size of the feature list. The ratio is 1 for a constant feature, and for all
    features when the label has one value only.
    """
    moments = [f(c).alias(f"{f.__name__}_{c}") for f in (F.avg, F.stddev_pop) for c in features]
    total = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum(F.col(label).cast("long")), F.lit(0)).alias("ones"), *moments).first()
    varying = [c for c in features if (total[f"stddev_pop_{c}"] or 0.0) >= LEAST_DEVIATION]
    if not varying or not 0 < total["ones"] < total["n"]:
        return dict.fromkeys(features, 1.0)
    means, deviations = (np.array([total[f"{f}_{c}"] for c in varying]) for f in ("avg", "stddev_pop"))
    data = rows.select(F.col(label).cast("double"), *[F.col(c).cast("double") for c in varying])
    penalties = np.array([0.0] + [penalty] * len(varying))

    def at(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Loss, gradient and curvature at these weights, the intercept first."""

        def sums(part: pa.RecordBatch) -> np.ndarray:
            y, *columns = (c.to_numpy(zero_copy_only=False) for c in part.columns)
            x = np.column_stack([np.ones(len(y)), (np.column_stack(columns) - means) / deviations])
            score = x @ weights
            chance = 0.5 * (1 + np.tanh(score / 2))
            loss = np.logaddexp(0, score).sum() - y @ score
            curvature = x.T @ (x * (chance * (1 - chance))[:, None])
            return np.vstack([curvature, x.T @ (chance - y), np.full(len(weights), loss)])

        found = sum_arrays(data, sums)
        loss = found[-1, 0] + penalties @ weights**2 / 2
        return loss, found[-2] + penalties * weights, found[:-2] + np.diag(penalties)

    weights = np.zeros(len(varying) + 1)
    weights[0] = np.log(total["ones"] / (total["n"] - total["ones"]))
    loss, gradient, curvature = at(weights)
    before = np.inf
    while True:
        step = np.linalg.solve(curvature, gradient)
        size = np.abs(step).max()
        if size <= TOLERANCE or before / 2 < size < NEARLY:
            break
        before = size
        tried = at(weights - step)
        # Far from the minimum a full step can overshoot. Near it, losses only differ by rounding.
        while tried[0] > loss + 1e-9 * abs(loss):
            step = step / 2
            tried = at(weights - step)
        weights, (loss, gradient, curvature) = weights - step, tried
    return dict.fromkeys(features, 1.0) | dict(zip(varying, np.exp(weights[1:]).tolist()))
