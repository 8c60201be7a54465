"""Declared schemas of the raw inputs and their readers.

Inputs are read with a declared schema, never inferred: the raw export keeps dates and flags as
text, and the cleaning steps decide what they mean.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CLIENT = "client_data"
PRICE = "price_data"
UPDATES = "contract_updates"
GRID = "tuning_grid"

CLIENT_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("channel_sales", T.StringType()),
        T.StructField("cons_12m", T.LongType()),
        T.StructField("cons_gas_12m", T.LongType()),
        T.StructField("cons_last_month", T.LongType()),
        T.StructField("date_activ", T.StringType()),
        T.StructField("date_end", T.StringType()),
        T.StructField("date_modif_prod", T.StringType()),
        T.StructField("date_renewal", T.StringType()),
        T.StructField("forecast_cons_12m", T.DoubleType()),
        T.StructField("forecast_cons_year", T.LongType()),
        T.StructField("forecast_discount_energy", T.DoubleType()),
        T.StructField("forecast_meter_rent_12m", T.DoubleType()),
        T.StructField("forecast_price_energy_off_peak", T.DoubleType()),
        T.StructField("forecast_price_energy_peak", T.DoubleType()),
        T.StructField("forecast_price_pow_off_peak", T.DoubleType()),
        T.StructField("has_gas", T.StringType()),
        T.StructField("imp_cons", T.DoubleType()),
        T.StructField("margin_gross_pow_ele", T.DoubleType()),
        T.StructField("margin_net_pow_ele", T.DoubleType()),
        T.StructField("nb_prod_act", T.LongType()),
        T.StructField("net_margin", T.DoubleType()),
        T.StructField("num_years_antig", T.LongType()),
        T.StructField("origin_up", T.StringType()),
        T.StructField("pow_max", T.DoubleType()),
        T.StructField("churn", T.IntegerType()),
    ]
)

PRICE_COLUMNS = [
    "price_off_peak_var",
    "price_peak_var",
    "price_mid_peak_var",
    "price_off_peak_fix",
    "price_peak_fix",
    "price_mid_peak_fix",
]

PRICE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("price_date", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in PRICE_COLUMNS]
)

UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("new_value", T.StringType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("setting_id", T.LongType()),
        T.StructField("n_estimators", T.LongType()),
        T.StructField("max_depth", T.LongType()),
        T.StructField("min_samples_split", T.LongType()),
        T.StructField("min_samples_leaf", T.LongType()),
    ]
)

SCHEMAS = {CLIENT: CLIENT_SCHEMA, PRICE: PRICE_SCHEMA, UPDATES: UPDATES_SCHEMA, GRID: GRID_SCHEMA}

# The four customer date columns, in table order.
CLIENT_DATE_COLUMNS = ["date_activ", "date_end", "date_modif_prod", "date_renewal"]


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base`` (a file or a folder of parts)."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Reads a raw table with its declared schema; columns not declared are not read."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_client(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CLIENT)


def read_price(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, PRICE)


def read_updates(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, UPDATES)


def read_grid(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, GRID)


def read_stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Opens a raw table as a file stream.

    A streaming file source watches a folder. A table stored as one file is watched through its
    parent folder with a file-name filter; a table stored as a folder of parts is watched directly,
    so new part files are read by the next run. One micro-batch takes all files that wait, unless
    ``max_files_per_trigger`` limits it.
    """
    path = table_path(base, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
