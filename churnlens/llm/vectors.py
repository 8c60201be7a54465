"""Embedding columns as whole numbers, and as NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Whole numbers per unit of an embedding's entry.
STEPS = 256


def whole_vectors(vectors: DataFrame, key: str, column: str, dimensions: int | None = None) -> DataFrame:
    """`key` and `x`, the entries of `column` times `STEPS`, rounded down; entries out of a long's range take its ends.

    Rows whose vector is NULL, holds NULL or non-finite entries, or has other than `dimensions` entries, are left out.
    """
    entries = F.col(column)
    fit = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    if dimensions is not None:
        fit = (F.size(entries) == dimensions) & fit
    return vectors.where(fit).select(key, F.transform(entries, lambda c: F.floor(c.cast("double") * STEPS)).alias("x"))


def usual_dimensions(whole: DataFrame, column: str = "x") -> int:
    """The commonest number of entries, the larger one on a tie; 0 without rows."""
    sizes = whole.groupBy(F.size(column).alias("entries")).count().where("entries > 0")
    top = sizes.orderBy(F.desc("count"), F.desc("entries")).first()
    return top["entries"] if top else 0


def matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors of an Arrow list column, one per row."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
