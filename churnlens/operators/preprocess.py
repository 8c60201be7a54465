"""Model-input preparation: category codes, the Yeo-Johnson power transform, the model table.

The Yeo-Johnson lambda is fitted by maximum likelihood as Spark jobs: equal values are counted once, one pass
gives the log-likelihood of a few lambdas of every column, and parabolas through the best ones lead to the maximum.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.operators.arrays import sum_arrays

# The ten skewed consumption and forecast columns that get the power transform.
SKEWED_COLUMNS = [
    "cons_12m",
    "cons_gas_12m",
    "cons_last_month",
    "forecast_cons_12m",
    "forecast_cons_year",
    "forecast_discount_energy",
    "forecast_meter_rent_12m",
    "forecast_price_energy_off_peak",
    "forecast_price_energy_peak",
    "forecast_price_pow_off_peak",
]
CATEGORY_COLUMNS = ["channel_sales", "origin_up"]
# Columns that never reach the model: dates, raw categories, the flag, antiquity and the month.
DROPPED_COLUMNS = [
    "date_activ",
    "date_end",
    "date_modif_prod",
    "date_renewal",
    "channel_sales",
    "origin_up",
    "consistency_flag",
    "num_years_antig",
    "month_year",
]
LABEL = "churn"
KEY = "id"


# ---------------------------------------------------------------- category codes


def category_codes(df: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """(column, value, code, customers): each distinct non-null value's 0-based position in
    code-point order. The result has one row per category value."""
    parts = [
        df.where(F.col(c).isNotNull()).groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("customers")).withColumn("column", F.lit(c))
        for c in cols
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)
    order = Window.partitionBy("column").orderBy("value")
    return long.select("column", "value", (F.row_number().over(order) - 1).cast("int").alias("code"), "customers")


def encode_categories(df: DataFrame, codes: DataFrame, cols: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Adds ``<col>_encoded`` from a code table; NULL or unknown values get NULL."""
    out = df
    for c in cols:
        lookup = codes.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_encoded"))
        out = out.join(lookup, c, "left")
    return out


# ---------------------------------------------------------------- Yeo-Johnson


def yeo_johnson(x: Column, lam: Column | float) -> Column:
    """The Yeo-Johnson transform of ``x`` with parameter ``lam`` (no standardising)."""
    lam = F.lit(lam) if not isinstance(lam, Column) else lam
    pos = F.when(F.abs(lam) < 1e-12, F.log1p(x)).otherwise((F.pow(x + 1.0, lam) - 1.0) / lam)
    neg = F.when(F.abs(lam - 2.0) < 1e-12, -F.log1p(-x)).otherwise(-(F.pow(1.0 - x, 2.0 - lam) - 1.0) / (2.0 - lam))
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x >= 0, pos).otherwise(neg)


def yeo_johnson_numpy(x: np.ndarray, lam: float) -> np.ndarray:
    """NumPy form of the transform, for the search of lambda."""
    x = np.asarray(x, dtype=float)
    out = np.empty_like(x)
    p, n = x >= 0, x < 0
    out[p] = np.log1p(x[p]) if abs(lam) < 1e-12 else ((x[p] + 1) ** lam - 1) / lam
    out[n] = -np.log1p(-x[n]) if abs(lam - 2) < 1e-12 else -((1 - x[n]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _log_likelihoods(counts: DataFrame, columns: dict[str, tuple[int, float, float]], tried: dict[str, list[float]]) -> dict[str, list[float]]:
    """Log-likelihood of a few lambdas per column (as many for each), in one pass over (column, x, n).

    ``columns`` holds the number of rows, the sum of sign(x) log(1 + |x|) and a typical value per column. Squares are taken
    about the typical value's transform. Two sums per column and lambda reach the driver.
    """
    typical = {c: columns[c][2] for c in tried}

    def sums(part: pa.RecordBatch) -> np.ndarray:
        name, x, n = part.column(0), part.column(1).to_numpy(), part.column(2).to_numpy()
        found = np.zeros((len(tried), len(next(iter(tried.values()))), 2))
        with np.errstate(all="ignore"):
            for i, (c, lambdas) in enumerate(tried.items()):
                own = np.flatnonzero(pc.equal(name, c).to_numpy(zero_copy_only=False))
                for k, lam in enumerate(lambdas if len(own) else []):
                    away = yeo_johnson_numpy(x[own], lam) - yeo_johnson_numpy([typical[c]], lam)
                    found[i, k] = (n[own] * away).sum(), (n[own] * away * away).sum()
        return found

    totals = sum_arrays(counts.where(F.col("column").isin(*tried)).select("column", "x", "n"), sums)
    found = {}
    for c, by_lambda in zip(tried, totals.tolist()):
        rows, signed, _ = columns[c]
        found[c] = []
        for lam, (total, squares) in zip(tried[c], by_lambda):
            variance = squares / rows - (total / rows) ** 2 if math.isfinite(squares) else math.inf
            fine = math.isfinite(variance) and variance > 0
            found[c].append((lam - 1.0) * signed - rows / 2.0 * math.log(variance) if fine else -math.inf)
    return found


# Where the search for lambda starts, and how far it goes: a larger one is no useful transform.
FIRST_LAMBDAS = [-4.0, -2.0, 0.0, 2.0, 4.0, 6.0]
MOST_LAMBDA = 1e6


def _next_lambdas(known: dict[float, float], tolerance: float) -> tuple[float, float, list[float]]:
    """The best lambda so far with its likelihood, and five to try next, none when it is within ``tolerance`` of the maximum.

    The best of the known ones and its neighbours bracket the maximum. The top of the parabola through them is the next guess,
    tried with a point on either side and the middles of the bracket's halves, so that it narrows whatever the curve's shape.
    When the best one is the outermost, the search goes on beyond it in doubling steps.
    """
    order = sorted(known)
    best = max(order, key=lambda v: (known[v], -abs(v - 1.0)))
    at = order.index(best)
    if at in (0, len(order) - 1):
        step = order[1] - order[0] if at == 0 else order[-1] - order[-2]
        return best, known[best], [best + (-step if at == 0 else step) * k for k in (1, 2, 4, 8, 16)]
    low, high = order[at - 1], order[at + 1]
    left, right = (known[best] - known[low]) / (best - low), (known[high] - known[best]) / (high - best)
    if math.isinf(left) or math.isinf(right) or left <= right:
        # No parabola: look on either side.
        thirds = [end + (best - end) * k / 3 for end in (low, high) for k in (1, 2)]
        return best, known[best], [] if high - low < tolerance else [*thirds, (low + best) / 2]
    bend = (right - left) / (high - low)
    slope = left + bend * (best - low)
    top = best - slope / (2 * bend)
    # Points closer than this differ by little more than rounding, and a parabola through them ends at the maximum.
    close = 1e-4 * max(1.0, abs(top))
    if abs(top - best) < tolerance or high - low < 2.5 * close:
        return top, known[best] - slope**2 / (4 * bend), []
    side = min(max(abs(top - best) / 8, close), (high - low) / 8)
    return best, known[best], [top - side, top, top + side, (low + best) / 2, (best + high) / 2]


def fit_yeo_johnson(df: DataFrame, cols: list[str], tolerance: float = 1e-7) -> dict[str, tuple[float, float, int]]:
    """Maximum-likelihood lambda per column: {column: (lambda, log_likelihood, n)}.

    Equal values are counted once, then each pass over the counts tries five lambdas per column (see ``_next_lambdas``).
    A constant column gets lambda 1 and no likelihood, a column without values too.
    """
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "column", "x").where("x IS NOT NULL")
    counts = long.groupBy("column", "x").agg(F.count("*").alias("n")).persist()
    try:
        signed = F.sum(F.col("n") * F.signum("x") * F.log1p(F.abs("x")))
        ends = counts.groupBy("column").agg(F.sum("n").alias("n"), signed.alias("s"), (F.min("x") == F.max("x")).alias("constant")).collect()
        fitted = {c: (1.0, math.nan, 0) for c in cols} | {r["column"]: (1.0, math.nan, r["n"]) for r in ends}
        middle = {r["column"]: r["s"] / r["n"] for r in ends}
        columns = {r["column"]: (r["n"], r["s"], math.copysign(math.expm1(abs(middle[r["column"]])), middle[r["column"]])) for r in ends}
        known: dict[str, dict[float, float]] = {r["column"]: {} for r in ends if not r["constant"]}
        tried = {c: FIRST_LAMBDAS for c in known}
        while tried:
            for c, likelihoods in _log_likelihoods(counts, columns, tried).items():
                known[c].update(zip(tried[c], likelihoods))
            steps = {c: _next_lambdas(known[c], tolerance) for c in tried}
            for c, (best, likelihood, following) in steps.items():
                if following and abs(best) > MOST_LAMBDA:
                    raise ValueError(f"no Yeo-Johnson lambda up to {MOST_LAMBDA:g} maximises the likelihood of {c}")
                fitted[c] = (best, likelihood, columns[c][0])
            tried = {c: following for c, (*_, following) in steps.items() if following}
        return fitted
    finally:
        counts.unpersist()


class _YeoJohnsonParams(HasInputCols):
    lambdas = Param(Params._dummy(), "lambdas", "fitted lambda of each input column", TypeConverters.toListFloat)


class YeoJohnsonModel(Model, _YeoJohnsonParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each input column by its Yeo-Johnson transform with the fitted lambda."""

    @keyword_only
    def __init__(self, inputCols=None, lambdas=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        lams = self.getOrDefault(self.lambdas)
        return dataset.withColumns({c: yeo_johnson(F.col(c).cast("double"), lam) for c, lam in zip(cols, lams)})


class YeoJohnson(Estimator, _YeoJohnsonParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits one maximum-likelihood Yeo-Johnson lambda per input column (see ``fit_yeo_johnson``)."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> YeoJohnsonModel:
        cols = self.getInputCols()
        fitted = fit_yeo_johnson(dataset, cols)
        return YeoJohnsonModel(inputCols=cols, lambdas=[fitted[c][0] for c in cols])


# ---------------------------------------------------------------- model table


def model_columns(feature_columns: list[str]) -> list[str]:
    """Column order of the model table: id, the kept feature-table columns, then the encodings."""
    kept = [c for c in feature_columns if c not in DROPPED_COLUMNS]
    return kept + [f"{c}_encoded" for c in CATEGORY_COLUMNS]


def feature_names(feature_columns: list[str]) -> list[str]:
    """The model features: every model-table column but the key and the label."""
    return [c for c in model_columns(feature_columns) if c not in (KEY, LABEL)]


def untransformed_model_rows(features: DataFrame, codes: DataFrame | None = None) -> DataFrame:
    """Encoded, reduced and complete model rows before the power transform; features as double."""
    codes = codes if codes is not None else category_codes(features)
    encoded = encode_categories(features, codes)
    cols = model_columns(features.columns)
    typed = encoded.select(
        *[
            F.col(c) if c == KEY else F.col(c).cast("int") if c == LABEL else F.col(c).cast("double").alias(c)
            for c in cols
        ]
    )
    return typed.na.drop("any")


def apply_lambdas(df: DataFrame, lambdas: dict[str, float]) -> DataFrame:
    return df.withColumns({c: yeo_johnson(F.col(c), lam) for c, lam in lambdas.items()})
