"""Reading document tables, and running Python over their texts in small batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.sources.tables import table_path

#: Texts handled at once inside a task, so that a batch of long texts stays small in memory.
ROWS_AT_ONCE = 256


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Key and text of every document in the folder `source`."""
    return spark.read.parquet(table_path(source, "documents")).select("doc_id", "text")


def map_texts(docs: DataFrame, work: Callable[[list[str]], dict[str, list | pa.Array]], schema: str) -> DataFrame:
    """Applies `work` to the texts (NULL as empty) and returns `doc_id` with the columns it makes, per `schema`.

    `work` gets up to `ROWS_AT_ONCE` texts and returns one value per text for each column.
    """
    out = docs.sparkSession.createDataFrame([], f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}").schema

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(out)
        for part in parts:
            for start in range(0, part.num_rows, ROWS_AT_ONCE):
                piece = part.slice(start, ROWS_AT_ONCE)
                made = work([x or "" for x in piece.column(1).to_pylist()])
                columns = [piece.column(0).cast(target.field(0).type)]
                columns += [made[f.name] if isinstance(made[f.name], pa.Array) else pa.array(made[f.name], f.type) for f in list(target)[1:]]
                yield pa.RecordBatch.from_arrays(columns, schema=target)

    return docs.select(F.col("doc_id"), F.col("text")).mapInArrow(batches, out)
