"""Headed CSV hand-off and stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV dialect of the hand-off files: RFC 4180 quoting with doubled quotes, empty field for NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


# An empty field is NULL and a quoted empty one is empty text. The reader tells them apart by itself
# as long as no text of the data stands for NULL.
_WRITING = {"nullValue": "", "emptyValue": '""'}
_READING = {"nullValue": "\u0000NULL\u0000", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def write_csv_table(df: DataFrame, path: str) -> None:
    """Writes ``df`` as a folder of headed CSV parts, replacing an earlier export."""
    df.write.mode("overwrite").options(**CSV_OPTIONS, **_WRITING).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Reads a headed CSV folder with a declared schema, or infers one when none is given.

    ``multiLine`` keeps quoted line breaks inside their field.
    """
    reader = spark.read.options(**CSV_OPTIONS, **_READING)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def read_csv_columns(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Reads the columns of ``schema`` from a headed CSV file or folder by their names, in whatever order they come."""
    text = spark.read.options(**CSV_OPTIONS, **_READING).csv(path)
    return text.select(*[text[f"`{f.name}`"].cast(f.dataType).alias(f.name) for f in schema.fields])
