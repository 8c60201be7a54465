"""The staged feature build: ingestion, merge, features and model input, each stage written.

A stage is reused when it finished earlier with the same inputs and parameters; a stage that was
stopped half way has no finish marker and is computed again. So a run that is stopped and started
again recomputes only the unfinished stages, and its result equals an uninterrupted run's.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import preprocess as pre
from churnlens.operators.features import FEATURE_COLUMNS, resolve_as_of
from churnlens.operators.features import feature_table as build_features
from churnlens.operators.ingest import split_client, split_prices
from churnlens.operators.prices import customer_price_table
from churnlens.plans.staged import input_fingerprint, staged_table
from churnlens.sources.io import read_csv_columns
from churnlens.sources.tables import CLIENT, CLIENT_SCHEMA, PRICE, PRICE_SCHEMA, read_client, read_price
from churnlens.sources.workspace import output_path, write_and_read, write_table

STAGES = ["client_clean", "price_clean", "customer_price_table", "feature_table", "category_codes", "yeo_johnson_lambdas", "model_table"]


def resumable_feature_build(
    spark: SparkSession, source: str, as_of: dt.date | str | None = None, out: str | None = None
) -> DataFrame:
    """Runs the stages in order and returns the model-table rows (key, label, the ten transformed
    columns and the two encodings)."""
    as_of = resolve_as_of(as_of)
    base = out or output_path(spark, source, "build")
    fp = input_fingerprint(spark, source, [CLIENT, PRICE], as_of=as_of)

    def stage(name: str, build) -> DataFrame:
        return staged_table(spark, f"{base}/{name}", f"{fp}:{name}", build)

    def client_stage() -> DataFrame:
        clean, rejected = split_client(read_client(spark, source))
        staged_table(spark, f"{base}/client_quarantine", f"{fp}:client_quarantine", lambda: rejected)
        return clean

    def price_stage() -> DataFrame:
        clean, rejected = split_prices(read_price(spark, source))
        staged_table(spark, f"{base}/price_quarantine", f"{fp}:price_quarantine", lambda: rejected)
        return clean

    clients = stage("client_clean", client_stage)
    prices = stage("price_clean", price_stage)
    merged = stage("customer_price_table", lambda: customer_price_table(clients, prices))
    features = stage("feature_table", lambda: build_features(clients, prices, as_of, merged))
    codes = stage("category_codes", lambda: pre.category_codes(features))
    untransformed = pre.untransformed_model_rows(features, codes)

    def fit_lambdas() -> DataFrame:
        fitted = pre.fit_yeo_johnson(untransformed, pre.SKEWED_COLUMNS)
        rows = [
            (c, int(fitted[c][2]), float(fitted[c][0]), None if math.isnan(fitted[c][1]) else float(fitted[c][1]))
            for c in pre.SKEWED_COLUMNS
        ]
        return spark.createDataFrame(rows, "column string, n bigint, lambda double, log_likelihood double")

    lambdas_table = stage("yeo_johnson_lambdas", fit_lambdas)
    # Ten rows: one lambda per transformed column.
    lambdas = {r["column"]: r["lambda"] for r in lambdas_table.collect()}
    model = stage("model_table", lambda: pre.apply_lambdas(untransformed, lambdas))
    return model.select(pre.KEY, pre.LABEL, *pre.SKEWED_COLUMNS, *[F.col(f"{c}_encoded") for c in pre.CATEGORY_COLUMNS])


def csv_feature_build(
    spark: SparkSession, clients_csv: str, prices_csv: str, as_of: dt.date | str | None = None, out: str | None = None
) -> DataFrame:
    """Ingestion, merge and features from the two headed CSV exports, customers and monthly prices.

    Columns are found by name. Writes the rejected rows of both, the merged table and the feature table;
    returns key, channel, origin and the derived features of every customer with prices.
    """
    base = out or output_path(spark, clients_csv, "csv_build")
    clients, rejected = split_client(read_csv_columns(spark, clients_csv, CLIENT_SCHEMA))
    write_table(rejected, f"{base}/client_quarantine")
    prices, rejected = split_prices(read_csv_columns(spark, prices_csv, PRICE_SCHEMA))
    write_table(rejected, f"{base}/price_quarantine")
    merged = write_and_read(customer_price_table(clients, prices), f"{base}/customer_price_table")
    features = write_and_read(build_features(clients, prices, resolve_as_of(as_of), merged), f"{base}/feature_table")
    return features.select("id", "channel_sales", "origin_up", *FEATURE_COLUMNS)
