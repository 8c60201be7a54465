"""Per-customer price features: volatility, window means, first and last prices, maxima.

All functions take clean price rows (see ``ingest.clean_prices``). One customer can hold a large
share of all rows; every aggregate here is partial, so each map task combines its own rows before
the shuffle and the hot customer costs one row per task, not one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.sources.tables import PRICE_COLUMNS

# Window cutoffs of the price means: rows strictly after these dates form the "6m" and "3m" windows.
CUTOFF_6M = dt.date(2015, 6, 1)
CUTOFF_3M = dt.date(2015, 10, 1)

# Price columns as spelled in the window-mean feature names, in input column order.
SHORT_NAMES = {
    "price_off_peak_var": "offpeak_var",
    "price_peak_var": "peak_var",
    "price_mid_peak_var": "midpeak_var",
    "price_off_peak_fix": "offpeak_fix",
    "price_peak_fix": "peak_fix",
    "price_mid_peak_fix": "midpeak_fix",
}
# Tariff periods: (feature name, variable price, fixed price).
PERIODS = [
    ("offpeak", "price_off_peak_var", "price_off_peak_fix"),
    ("peak", "price_peak_var", "price_peak_fix"),
    ("midpeak", "price_mid_peak_var", "price_mid_peak_fix"),
]
WINDOWS = ["year", "6m", "3m"]
#: Column by which rows are dealt to tasks besides the customer (see ``ingest.clean_prices_by_customer``).
DEALT_BY = "_dealt_by"


def window_mean_columns() -> list[str]:
    cols = []
    for w in WINDOWS:
        for period, var, fix in PERIODS:
            cols += [f"mean_{w}_price_{SHORT_NAMES[var]}", f"mean_{w}_price_{SHORT_NAMES[fix]}"]
        cols += [f"mean_{w}_price_p1", f"mean_{w}_price_p2", f"mean_{w}_price_p3"]
    return cols


def mean_std_columns() -> list[str]:
    return [f"{c}_{s}" for c in PRICE_COLUMNS for s in ("mean", "std")]


def _mean_std_aggs() -> list[Column]:
    aggs = []
    for c in PRICE_COLUMNS:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_std")]
    return aggs


def _window_aggs(cutoff_6m: dt.date, cutoff_3m: dt.date) -> list[Column]:
    after = {
        "year": None,
        "6m": F.col("price_date") > F.lit(cutoff_6m),
        "3m": F.col("price_date") > F.lit(cutoff_3m),
    }
    aggs = []
    for w in WINDOWS:
        for c in PRICE_COLUMNS:
            value = F.col(c) if after[w] is None else F.when(after[w], F.col(c))
            aggs.append(F.avg(value).alias(f"mean_{w}_price_{SHORT_NAMES[c]}"))
    return aggs


def _with_period_totals(df: DataFrame) -> DataFrame:
    totals = {}
    for w in WINDOWS:
        for i, (_, var, fix) in enumerate(PERIODS, start=1):
            totals[f"mean_{w}_price_p{i}"] = F.col(f"mean_{w}_price_{SHORT_NAMES[var]}") + F.col(
                f"mean_{w}_price_{SHORT_NAMES[fix]}"
            )
    return df.withColumns(totals)


def price_mean_std(prices: DataFrame) -> DataFrame:
    """Mean and sample standard deviation of the six prices per customer."""
    return prices.groupBy("id").agg(*_mean_std_aggs()).select("id", *mean_std_columns())


def price_window_means(
    prices: DataFrame, cutoff_6m: dt.date = CUTOFF_6M, cutoff_3m: dt.date = CUTOFF_3M
) -> DataFrame:
    """Mean prices over all rows and over rows strictly after each cutoff, with period totals.

    Only customers with a row after the later cutoff are kept, as when the three windows are
    joined on the customer. All three windows come from one aggregate, so one shuffle.
    """
    agg = (
        prices.groupBy("id")
        .agg(*_window_aggs(cutoff_6m, cutoff_3m), F.count(F.when(F.col("price_date") > F.lit(cutoff_3m), 1)).alias("_n3"))
        .where(F.col("_n3") > 0)
    )
    return _with_period_totals(agg).select("id", *window_mean_columns())


def price_features(
    prices: DataFrame, cutoff_6m: dt.date = CUTOFF_6M, cutoff_3m: dt.date = CUTOFF_3M
) -> DataFrame:
    """The 39 per-customer price features (window means, period totals, mean and std) in one pass."""
    agg = (
        prices.groupBy("id")
        .agg(
            *_window_aggs(cutoff_6m, cutoff_3m),
            *_mean_std_aggs(),
            F.count(F.when(F.col("price_date") > F.lit(cutoff_3m), 1)).alias("_n3"),
        )
        .where(F.col("_n3") > 0)
    )
    return _with_period_totals(agg).select("id", *window_mean_columns(), *mean_std_columns())


def monthly_offpeak_price(prices: DataFrame) -> DataFrame:
    """Off-peak variable and fixed price per customer and month, repeated rows averaged."""
    return prices.groupBy("id", "price_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("price_off_peak_var").alias("price_off_peak_var"),
        F.avg("price_off_peak_fix").alias("price_off_peak_fix"),
    )


def _first_last(monthly: DataFrame) -> list[Column]:
    out = [F.min("price_date").alias("first_date"), F.max("price_date").alias("last_date")]
    for src, name in [("price_off_peak_var", "var"), ("price_off_peak_fix", "fix")]:
        known = F.when(F.col(src).isNotNull(), F.col("price_date"))
        out += [F.min_by(src, known).alias(f"first_{name}"), F.max_by(src, known).alias(f"last_{name}")]
    return out


def first_last_offpeak_price(monthly: DataFrame) -> DataFrame:
    """Earliest and latest known monthly off-peak prices per customer, each column on its own."""
    return monthly.groupBy("id").agg(*_first_last(monthly)).select(
        "id", "first_date", "last_date", "first_var", "last_var", "first_fix", "last_fix"
    )


def offpeak_price_delta(first_last: DataFrame) -> DataFrame:
    """Last minus first known off-peak price, energy (variable) and power (fixed)."""
    return first_last.select(
        "id",
        (F.col("last_var") - F.col("first_var")).alias("offpeak_diff_dec_january_energy"),
        (F.col("last_fix") - F.col("first_fix")).alias("offpeak_diff_dec_january_power"),
    )


MAX_PRICE_COLUMNS = [f"max_price_change_{p}" for p, _, _ in PERIODS]


def row_max_columns() -> list[Column]:
    """Per price row, the larger of the variable and fixed price of each period.

    The names say "change" but the values are price levels. ``greatest`` skips a NULL side.
    """
    return [F.greatest(var, fix).alias(f"max_price_change_{p}") for p, var, fix in PERIODS]


def price_row_max(prices: DataFrame) -> DataFrame:
    return prices.select("id", "price_date", *row_max_columns())


def customer_max_price(row_max: DataFrame) -> DataFrame:
    """Per customer, the largest row maximum of each period."""
    return row_max.groupBy("id").agg(*[F.max(c).alias(c) for c in MAX_PRICE_COLUMNS])


def customer_price_changes(prices: DataFrame) -> DataFrame:
    """Per customer: the off-peak deltas and the period maxima.

    The monthly aggregate also carries each month's row maxima, so the second aggregate runs over
    at most one row per customer and month. Rows dealt by customer are not shuffled for it.
    """
    monthly = prices.groupBy("id", "price_date", *[c for c in prices.columns if c == DEALT_BY]).agg(
        F.avg("price_off_peak_var").alias("price_off_peak_var"),
        F.avg("price_off_peak_fix").alias("price_off_peak_fix"),
        *[F.max(F.greatest(var, fix)).alias(f"_m_{p}") for p, var, fix in PERIODS],
    )
    per_customer = monthly.groupBy("id").agg(
        *_first_last(monthly), *[F.max(f"_m_{p}").alias(f"max_price_change_{p}") for p, _, _ in PERIODS]
    )
    return per_customer.select(
        "id",
        (F.col("last_var") - F.col("first_var")).alias("offpeak_diff_dec_january_energy"),
        (F.col("last_fix") - F.col("first_fix")).alias("offpeak_diff_dec_january_power"),
        *MAX_PRICE_COLUMNS,
    )


def orphan_prices(prices: DataFrame, client: DataFrame) -> DataFrame:
    """Price histories whose id is not a customer. Prices are reduced per id before the anti join."""
    per_id = prices.groupBy("id").agg(
        F.count(F.lit(1)).alias("price_rows"),
        F.min("price_date").alias("first_date"),
        F.max("price_date").alias("last_date"),
    )
    return per_id.join(client.select("id").distinct(), "id", "left_anti")


def customers_without_prices(customers: DataFrame, prices: DataFrame) -> DataFrame:
    """Customers with no clean price row; they lose every price feature."""
    return customers.select("id", "channel_sales", "churn").join(prices.select("id").distinct(), "id", "left_anti")


def price_conflicts(prices: DataFrame) -> DataFrame:
    """Customer months with two or more different price rows and the spread of off-peak energy price."""
    return (
        prices.groupBy("id", "price_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            (F.max("price_off_peak_var") - F.min("price_off_peak_var")).alias("off_peak_var_spread"),
        )
        .where(F.col("rows") >= 2)
    )


def price_quantiles_approx(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of each price per month, across customers.

    ``percentile_approx`` merges fixed-size sketches, so the work is partial and the rank error is
    at most rows / accuracy.
    """
    long = prices.unpivot("price_date", PRICE_COLUMNS, "column", "value")
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (
        long.groupBy("price_date", "column")
        .agg(F.count("value").alias("rows"), q.alias("_q"))
        .select(
            "price_date",
            "column",
            "rows",
            F.col("_q")[0].alias("p05"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p95"),
        )
    )


def customer_price_table(customers: DataFrame, prices: DataFrame) -> DataFrame:
    """Clean customers with ``month_year`` (month of activation) and the 39 price features.

    A left join: customers without a price after the latest cutoff keep NULL price features.
    """
    with_month = customers.withColumn("month_year", F.trunc("date_activ", "month"))
    return with_month.join(price_features(prices), "id", "left")


# Reference SQL (DuckDB, views client_data and price_data).
CLEAN_PRICES_SQL = """
SELECT DISTINCT id, price_date,
  CASE WHEN isnan(price_off_peak_var) THEN NULL ELSE price_off_peak_var END AS price_off_peak_var,
  CASE WHEN isnan(price_peak_var) THEN NULL ELSE price_peak_var END AS price_peak_var,
  CASE WHEN isnan(price_mid_peak_var) THEN NULL ELSE price_mid_peak_var END AS price_mid_peak_var,
  CASE WHEN isnan(price_off_peak_fix) THEN NULL ELSE price_off_peak_fix END AS price_off_peak_fix,
  CASE WHEN isnan(price_peak_fix) THEN NULL ELSE price_peak_fix END AS price_peak_fix,
  CASE WHEN isnan(price_mid_peak_fix) THEN NULL ELSE price_mid_peak_fix END AS price_mid_peak_fix
FROM (SELECT * REPLACE (CASE WHEN regexp_full_match(price_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                             THEN try_strptime(price_date, '%Y-%m-%d')::DATE END AS price_date)
      FROM price_data) p
WHERE price_date IS NOT NULL
"""

PRICE_MEAN_STD_SQL = f"""
SELECT id,
  avg(price_off_peak_var) AS price_off_peak_var_mean, stddev_samp(price_off_peak_var) AS price_off_peak_var_std,
  avg(price_peak_var) AS price_peak_var_mean, stddev_samp(price_peak_var) AS price_peak_var_std,
  avg(price_mid_peak_var) AS price_mid_peak_var_mean, stddev_samp(price_mid_peak_var) AS price_mid_peak_var_std,
  avg(price_off_peak_fix) AS price_off_peak_fix_mean, stddev_samp(price_off_peak_fix) AS price_off_peak_fix_std,
  avg(price_peak_fix) AS price_peak_fix_mean, stddev_samp(price_peak_fix) AS price_peak_fix_std,
  avg(price_mid_peak_fix) AS price_mid_peak_fix_mean, stddev_samp(price_mid_peak_fix) AS price_mid_peak_fix_std
FROM ({CLEAN_PRICES_SQL}) p GROUP BY id
"""


def _window_sql(w: str, cond: str | None) -> str:
    parts = []
    for c in PRICE_COLUMNS:
        v = c if cond is None else f"CASE WHEN {cond} THEN {c} END"
        parts.append(f"avg({v}) AS mean_{w}_price_{SHORT_NAMES[c]}")
    return ", ".join(parts)


PRICE_WINDOW_MEANS_SQL = f"""
WITH m AS (
  SELECT id, {_window_sql('year', None)}, {_window_sql('6m', "price_date > DATE '2015-06-01'")},
         {_window_sql('3m', "price_date > DATE '2015-10-01'")}
  FROM ({CLEAN_PRICES_SQL}) p GROUP BY id
  HAVING count(*) FILTER (WHERE price_date > DATE '2015-10-01') > 0)
SELECT id,
""" + ",\n".join(
    f"  mean_{w}_price_offpeak_var, mean_{w}_price_offpeak_fix, mean_{w}_price_peak_var, mean_{w}_price_peak_fix, "
    f"mean_{w}_price_midpeak_var, mean_{w}_price_midpeak_fix, "
    f"mean_{w}_price_offpeak_var + mean_{w}_price_offpeak_fix AS mean_{w}_price_p1, "
    f"mean_{w}_price_peak_var + mean_{w}_price_peak_fix AS mean_{w}_price_p2, "
    f"mean_{w}_price_midpeak_var + mean_{w}_price_midpeak_fix AS mean_{w}_price_p3"
    for w in WINDOWS
) + "\nFROM m"

MONTHLY_OFFPEAK_PRICE_SQL = f"""
SELECT id, price_date, count(*)::BIGINT AS rows, avg(price_off_peak_var) AS price_off_peak_var,
       avg(price_off_peak_fix) AS price_off_peak_fix
FROM ({CLEAN_PRICES_SQL}) p GROUP BY id, price_date
"""

FIRST_LAST_OFFPEAK_PRICE_SQL = f"""
SELECT id, min(price_date) AS first_date, max(price_date) AS last_date,
  arg_min(price_off_peak_var, price_date) FILTER (WHERE price_off_peak_var IS NOT NULL) AS first_var,
  arg_max(price_off_peak_var, price_date) FILTER (WHERE price_off_peak_var IS NOT NULL) AS last_var,
  arg_min(price_off_peak_fix, price_date) FILTER (WHERE price_off_peak_fix IS NOT NULL) AS first_fix,
  arg_max(price_off_peak_fix, price_date) FILTER (WHERE price_off_peak_fix IS NOT NULL) AS last_fix
FROM ({MONTHLY_OFFPEAK_PRICE_SQL}) m GROUP BY id
"""

OFFPEAK_PRICE_DELTA_SQL = f"""
SELECT id, last_var - first_var AS offpeak_diff_dec_january_energy,
       last_fix - first_fix AS offpeak_diff_dec_january_power
FROM ({FIRST_LAST_OFFPEAK_PRICE_SQL}) f
"""

_ROW_MAX_SQL = """
  CASE WHEN price_off_peak_var IS NULL THEN price_off_peak_fix WHEN price_off_peak_fix IS NULL THEN price_off_peak_var
       ELSE greatest(price_off_peak_var, price_off_peak_fix) END AS max_price_change_offpeak,
  CASE WHEN price_peak_var IS NULL THEN price_peak_fix WHEN price_peak_fix IS NULL THEN price_peak_var
       ELSE greatest(price_peak_var, price_peak_fix) END AS max_price_change_peak,
  CASE WHEN price_mid_peak_var IS NULL THEN price_mid_peak_fix WHEN price_mid_peak_fix IS NULL THEN price_mid_peak_var
       ELSE greatest(price_mid_peak_var, price_mid_peak_fix) END AS max_price_change_midpeak
"""

PRICE_ROW_MAX_SQL = f"SELECT id, price_date, {_ROW_MAX_SQL} FROM ({CLEAN_PRICES_SQL}) p"

CUSTOMER_MAX_PRICE_SQL = f"""
SELECT id, max(max_price_change_offpeak) AS max_price_change_offpeak,
       max(max_price_change_peak) AS max_price_change_peak,
       max(max_price_change_midpeak) AS max_price_change_midpeak
FROM ({PRICE_ROW_MAX_SQL}) r GROUP BY id
"""

ORPHAN_PRICES_SQL = f"""
SELECT id, count(*)::BIGINT AS price_rows, min(price_date) AS first_date, max(price_date) AS last_date
FROM ({CLEAN_PRICES_SQL}) p WHERE id NOT IN (SELECT id FROM client_data) GROUP BY id
"""

CUSTOMERS_WITHOUT_PRICES_SQL = f"""
SELECT id, channel_sales, churn FROM (SELECT DISTINCT * FROM client_data) c
WHERE NOT EXISTS (SELECT 1 FROM ({CLEAN_PRICES_SQL}) p WHERE p.id = c.id)
"""

PRICE_CONFLICTS_SQL = f"""
SELECT id, price_date, count(*)::BIGINT AS rows, max(price_off_peak_var) - min(price_off_peak_var) AS off_peak_var_spread
FROM ({CLEAN_PRICES_SQL}) p GROUP BY id, price_date HAVING count(*) >= 2
"""
