"""Arithmetic that stays defined on the dirty inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NULL in place of not-a-number, so that aggregates skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_div(a: Column, b: Column) -> Column:
    """a / b, or NULL when b is zero or either side is NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def bias_adjusted_skewness(g1: Column, n: Column, is_constant: Column) -> Column:
    """Adjusted Fisher-Pearson skewness from the population skewness g1 over n values.

    NULL below three values and 0 for a constant column.
    """
    n = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(is_constant, F.lit(0.0))
        .otherwise(g1 * F.sqrt(n * (n - 1)) / (n - 2))
    )


def bias_corrected_kurtosis(g2: Column, n: Column, is_constant: Column) -> Column:
    """Sample excess kurtosis from the population excess kurtosis g2; NULL below four values or constant."""
    n = n.cast("double")
    return F.when((n >= 4) & ~is_constant, ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3)))


def pearson_from_moments(sxy: Column, sxx: Column, syy: Column, n: Column) -> Column:
    """Pearson r from centred co-moments; NULL when n < 2 or a side is constant."""
    den = F.sqrt(sxx * syy)
    return F.when((n >= 2) & (den > 0), sxy / den)
