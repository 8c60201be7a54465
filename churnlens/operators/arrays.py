"""Sums of NumPy arrays over all rows of a DataFrame.

For statistics that are one array per table, such as the products of all column pairs. Its size must be fixed by
the columns, not by the rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def sum_arrays(df: DataFrame, work: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """Adds up the arrays that ``work`` makes of the batches of ``df``; None without rows.

    Every task sends one array. A second, smaller set of tasks adds those up, so the driver receives about the
    square root of their number.
    """

    def add(arrays: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        total = None
        for array in arrays:
            total = array if total is None else total + array
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], ["total"])

    def first(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(work(part) for part in parts if part.num_rows)

    def second(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return add(pickle.loads(total) for part in parts for total in part.column(0).to_pylist())

    tasks = math.isqrt(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))) + 1
    totals = df.mapInArrow(first, "total binary").repartition(tasks).mapInArrow(second, "total binary").collect()
    return sum((pickle.loads(r["total"]) for r in totals[1:]), pickle.loads(totals[0]["total"])) if totals else None
