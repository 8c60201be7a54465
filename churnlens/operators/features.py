"""Consumption, tenure and price-change features, and the per-customer feature table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date
from churnlens.functions.numeric import safe_div
from churnlens.operators.customers import distinct_customers
from churnlens.operators.prices import (
    MAX_PRICE_COLUMNS,
    customer_price_changes,
    customer_price_table,
    row_max_columns,
)
from churnlens.operators.ranking import equal_groups, running_start

# Tolerance of the forecast-consistency flag: |actual - forecast| / actual at most this.
CONSISTENCY_TOLERANCE = 0.1

FEATURE_COLUMNS = [
    "offpeak_diff_dec_january_energy",
    "offpeak_diff_dec_january_power",
    "consumption_growth_12m",
    "consistency_flag",
    "average_monthly_consumption_12m",
    "change_in_monthlyconsumption",
    "percentage_change_monthlyconsumption",
    "tenure",
    *MAX_PRICE_COLUMNS,
]

CONSUMPTION_COLUMNS = [
    "consumption_growth_12m",
    "consistency_flag",
    "average_monthly_consumption_12m",
    "change_in_monthlyconsumption",
    "percentage_change_monthlyconsumption",
]


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """The reference date for open contracts; today (UTC) when not given."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    return as_of


def with_consumption_features(df: DataFrame, tolerance: float = CONSISTENCY_TOLERANCE) -> DataFrame:
    """Adds growth, forecast consistency, monthly average, last-month change and its percentage.

    The consistency flag divides by signed consumption: zero or NULL gives 0 and a negative value
    gives 1. The percentage is 0 when the average is 0 or an input is missing.
    """
    cons = F.col("cons_12m").cast("double")
    average = cons / 12.0
    change = F.col("cons_last_month").cast("double") - average
    ratio = safe_div(F.abs(cons - F.col("forecast_cons_12m")), cons)
    return df.withColumns(
        {
            "consumption_growth_12m": (F.col("forecast_cons_12m") - cons).cast("double"),
            "consistency_flag": F.when(ratio <= tolerance, 1).otherwise(0).cast("int"),
            "average_monthly_consumption_12m": average,
            "change_in_monthlyconsumption": change,
            "percentage_change_monthlyconsumption": F.coalesce(safe_div(change, average) * 100.0, F.lit(0.0)),
        }
    )


def tenure_column(as_of: dt.date, start: str = "date_activ", end: str = "date_end"):
    """Days from activation to contract end, or to ``as_of`` for an open contract."""
    return F.datediff(F.coalesce(F.col(end), F.lit(as_of)), F.col(start)).cast("int")


def consumption_features(client: DataFrame) -> DataFrame:
    """Consumption features per customer of the raw snapshot."""
    return with_consumption_features(distinct_customers(client)).select("id", *CONSUMPTION_COLUMNS)


def tenure_days(client: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Tenure in days per customer of the raw snapshot; invalid date text counts as missing."""
    as_of = resolve_as_of(as_of)
    rows = distinct_customers(client).select(
        "id", parse_date("date_activ").alias("date_activ"), parse_date("date_end").alias("date_end")
    )
    return rows.select("id", tenure_column(as_of).alias("tenure"))


def feature_table(
    customers: DataFrame, prices: DataFrame, as_of: dt.date | str | None = None, merged: DataFrame | None = None
) -> DataFrame:
    """The full feature table: customer_price_table columns, then the eleven derived features.

    One row per clean customer with at least one clean price row. ``merged`` is a stored
    customer_price_table of the same inputs, which then is not computed again.
    """
    as_of = resolve_as_of(as_of)
    merged = customer_price_table(customers, prices) if merged is None else merged
    changes = customer_price_changes(prices)
    table = with_consumption_features(merged.join(changes, "id", "inner")).withColumn("tenure", tenure_column(as_of))
    return table.select(*merged.columns, *FEATURE_COLUMNS)


def feature_table_price_rows(features: DataFrame, prices: DataFrame) -> DataFrame:
    """The feature table at one row per customer and clean price row.

    Each row carries that price row's maxima in place of the customer's; every other column keeps
    the customer's value. ``price_date`` and a ``row_key`` (a hash of the price row) are added at the
    end so that rows can be told apart.
    """
    row_max = prices.select(
        "id",
        "price_date",
        *row_max_columns(),
        F.xxhash64("id", "price_date", *[c for c in prices.columns if c.startswith("price_") and c != "price_date"]).alias(
            "row_key"
        ),
    )
    base = features.drop(*MAX_PRICE_COLUMNS)
    joined = base.join(row_max, "id", "inner")
    return joined.select(*features.columns, "price_date", "row_key")


SENSITIVITY_COLUMNS = [
    "offpeak_diff_dec_january_energy",
    "offpeak_diff_dec_january_power",
    "mean_year_price_p1",
    "mean_year_price_p2",
    "mean_year_price_p3",
    "price_off_peak_var_std",
    "price_off_peak_fix_std",
]


def price_sensitivity_summary(features: DataFrame) -> DataFrame:
    """Mean price level, change and spread of churned against retained customers."""
    return features.groupBy("churn").agg(
        F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"avg_{c}") for c in SENSITIVITY_COLUMNS]
    )


def churn_by_price_delta_decile(features: DataFrame, groups: int = 10) -> DataFrame:
    """Churn rate over ten equal-count groups of the off-peak energy price change.

    Rows are ordered by the change, then by id; positions come from a range-partitioned ranking, so
    no task sorts the whole table.
    """
    delta = "offpeak_diff_dec_january_energy"
    rows = features.where(F.col(delta).isNotNull()).select("id", "churn", delta)
    ranked = running_start(rows, [], [delta, "id"], out_col="_pos")
    # The row count is one number; a global count keeps it off any single-task window.
    total = rows.count()
    decile = equal_groups(F.col("_pos"), F.lit(total), groups) + 1
    return (
        ranked.withColumn("decile", decile)
        .groupBy("decile")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.min(delta).alias("min_delta"),
            F.max(delta).alias("max_delta"),
            F.count(F.when(F.col("churn") == 1, 1)).alias("churned"),
        )
        .select(
            "decile",
            "customers",
            "min_delta",
            "max_delta",
            "churned",
            (F.col("churned") / F.col("customers")).alias("churn_rate"),
        )
    )
