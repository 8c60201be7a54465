"""Exploration jobs over the raw customer snapshot: who churns, by segment and cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import customers as ops
from churnlens.operators import distributions as dist
from churnlens.sources.tables import read_client, read_price
from churnlens.sources.workspace import output_path, write_and_read, write_table


def label_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Count and percentage of retained and churned customers."""
    return ops.label_distribution(read_client(spark, source))


def churn_by_activation_month(spark: SparkSession, source: str) -> DataFrame:
    """Churned customers per month of contract activation."""
    return ops.churn_by_activation_month(read_client(spark, source))


def churn_rate_by_channel(spark: SparkSession, source: str) -> DataFrame:
    """Churn rate per sales channel, highest first."""
    return ops.churn_rate_by_channel(read_client(spark, source))


def churn_rate_by_origin(spark: SparkSession, source: str) -> DataFrame:
    """Churn rate per campaign of origin, highest first."""
    return ops.churn_rate_by_origin(read_client(spark, source))


def churn_rate_by_gas(spark: SparkSession, source: str) -> DataFrame:
    """Churn rate with and without a gas contract."""
    return ops.churn_rate_by_gas(read_client(spark, source))


def churn_rate_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Churn rate for every combination of channel, origin and gas flag, with all subtotals."""
    return ops.churn_rate_rollup(read_client(spark, source))


def churn_by_activation_cohort(spark: SparkSession, source: str) -> DataFrame:
    """Churn rate and mean consumption per activation year."""
    return ops.churn_by_activation_cohort(read_client(spark, source))


def churn_by_tenure_band(spark: SparkSession, source: str) -> DataFrame:
    """Churn rate by whole years as a customer."""
    return ops.churn_by_tenure_band(read_client(spark, source))


def scatter_by_label(spark: SparkSession, source: str, bins: int = dist.DEFAULT_BINS) -> DataFrame:
    """Customers per churn class and cell of a bins x bins grid of actual against forecast yearly
    consumption."""
    return dist.scatter_by_label(read_client(spark, source), bins)


def density_by_label(spark: SparkSession, source: str) -> DataFrame:
    """Smoothed density of yearly consumption per churn class, scaled by the class share."""
    return dist.density_by_label(read_client(spark, source))


def forecast_density_by_label(spark: SparkSession, source: str) -> DataFrame:
    """The same density for the consumption forecast of the next 12 months."""
    return dist.density_by_label(read_client(spark, source), "forecast_cons_12m")


def consumption_joint_plot(spark: SparkSession, source: str) -> DataFrame:
    """Data behind the joint plot of actual and forecast consumption: the density along both axes, with the bin counts of
    ``scatter_by_label`` written beside it."""
    out = f"{output_path(spark, source)}/consumption_joint_plot"
    write_table(scatter_by_label(spark, source), f"{out}_bins")
    return write_and_read(dist.joint_densities(read_client(spark, source)), out)


def head_rows(spark: SparkSession, source: str, n: int = 5) -> DataFrame:
    """The first ``n`` customer rows by id, as stored, whatever the order of rows and files; writes the same preview of the
    price rows, by id and date."""
    write_table(ops.first_rows(read_price(spark, source), ["id", "price_date"], n), f"{output_path(spark, source)}/price_preview")
    return ops.first_rows(read_client(spark, source), ["id"], n)


HEAD_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY id COLLATE "C")::INTEGER AS position, * FROM (SELECT * FROM client_data ORDER BY id COLLATE "C" LIMIT 5) c
"""
