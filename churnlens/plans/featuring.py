"""Feature jobs: the merged customer table, derived features and their first readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import features as ops
from churnlens.operators.ingest import clean_client, clean_prices, clean_prices_by_customer
from churnlens.operators.prices import MAX_PRICE_COLUMNS, customer_price_table
from churnlens.sources.io import read_csv_table, write_csv_table
from churnlens.sources.tables import CLIENT_SCHEMA, read_client, read_price
from churnlens.sources.workspace import output_path, write_and_read

FEATURE_TABLE = "feature_table"


def build_feature_table(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """The full feature table of the inputs at ``source`` (not written)."""
    return ops.feature_table(
        clean_client(read_client(spark, source)), clean_prices_by_customer(read_price(spark, source)), ops.resolve_as_of(as_of)
    )


def written_feature_table(
    spark: SparkSession, source: str, as_of: dt.date | str | None = None, out: str | None = None
) -> DataFrame:
    """Writes the full feature table and returns it read back."""
    out = out or output_path(spark, source)
    return write_and_read(build_feature_table(spark, source, as_of), f"{out}/{FEATURE_TABLE}")


def feature_table(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Writes the feature table; returns id and the eleven derived features per customer."""
    return written_feature_table(spark, source, as_of).select("id", *ops.FEATURE_COLUMNS)


def feature_table_price_rows(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Writes the feature table at one row per price row; returns id and that row's maxima."""
    features = build_feature_table(spark, source, as_of)
    rows = ops.feature_table_price_rows(features, clean_prices(read_price(spark, source)))
    stored = write_and_read(rows, f"{output_path(spark, source)}/{FEATURE_TABLE}_price_rows")
    return stored.select("id", *MAX_PRICE_COLUMNS)


def consumption_features(spark: SparkSession, source: str) -> DataFrame:
    """Consumption growth, forecast consistency, monthly average and last-month change."""
    return ops.consumption_features(read_client(spark, source))


def tenure_days(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Days each customer has been active, to contract end or ``as_of``."""
    return ops.tenure_days(read_client(spark, source), as_of)


def price_sensitivity_summary(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Price level, change and spread of churned against retained customers."""
    return ops.price_sensitivity_summary(build_feature_table(spark, source, as_of))


def churn_by_price_delta_decile(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Churn rate across ten equal-count groups of the off-peak energy price change."""
    return ops.churn_by_price_delta_decile(build_feature_table(spark, source, as_of))


def merged_csv_export(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Writes the merged customer table as a headed CSV folder, replacing an earlier export, and
    returns the customer columns read back from it."""
    merged = customer_price_table(clean_client(read_client(spark, source)), clean_prices_by_customer(read_price(spark, source)))
    path = out or f"{output_path(spark, source)}/merged_csv"
    write_csv_table(merged, path)
    back = read_csv_table(spark, path, merged.schema)
    return back.select(*[f.name for f in CLIENT_SCHEMA.fields], F.col("month_year"))


# Reference SQL (DuckDB, views named after the raw tables); ``as_of`` is the run date.
def _feature_sql() -> dict[str, str]:
    from churnlens.operators.prices import CLEAN_PRICES_SQL, PRICE_MEAN_STD_SQL, PRICE_WINDOW_MEANS_SQL
    from churnlens.plans.cleaning import CLEAN_CLIENT_SQL

    merged = f"""
    SELECT c.*, date_trunc('month', c.date_activ)::DATE AS month_year, w.* EXCLUDE (id), s.* EXCLUDE (id)
    FROM ({CLEAN_CLIENT_SQL}) c
    LEFT JOIN (({PRICE_WINDOW_MEANS_SQL}) w JOIN ({PRICE_MEAN_STD_SQL}) s USING (id)) ON c.id = w.id
    """
    monthly = f"""
    SELECT id, price_date, avg(price_off_peak_var) AS v, avg(price_off_peak_fix) AS f,
      max(CASE WHEN price_off_peak_var IS NULL THEN price_off_peak_fix WHEN price_off_peak_fix IS NULL THEN price_off_peak_var
               ELSE greatest(price_off_peak_var, price_off_peak_fix) END) AS m1,
      max(CASE WHEN price_peak_var IS NULL THEN price_peak_fix WHEN price_peak_fix IS NULL THEN price_peak_var
               ELSE greatest(price_peak_var, price_peak_fix) END) AS m2,
      max(CASE WHEN price_mid_peak_var IS NULL THEN price_mid_peak_fix WHEN price_mid_peak_fix IS NULL THEN price_mid_peak_var
               ELSE greatest(price_mid_peak_var, price_mid_peak_fix) END) AS m3
    FROM ({CLEAN_PRICES_SQL}) p GROUP BY id, price_date
    """
    changes = f"""
    SELECT id,
      arg_max(v, price_date) FILTER (WHERE v IS NOT NULL) - arg_min(v, price_date) FILTER (WHERE v IS NOT NULL)
        AS offpeak_diff_dec_january_energy,
      arg_max(f, price_date) FILTER (WHERE f IS NOT NULL) - arg_min(f, price_date) FILTER (WHERE f IS NOT NULL)
        AS offpeak_diff_dec_january_power,
      max(m1) AS max_price_change_offpeak, max(m2) AS max_price_change_peak, max(m3) AS max_price_change_midpeak
    FROM ({monthly}) m GROUP BY id
    """
    consumption = """
      (forecast_cons_12m - cons_12m)::DOUBLE AS consumption_growth_12m,
      CASE WHEN cons_12m <> 0 AND abs(cons_12m - forecast_cons_12m) / cons_12m <= 0.1 THEN 1 ELSE 0 END::INTEGER AS consistency_flag,
      cons_12m / 12.0::DOUBLE AS average_monthly_consumption_12m,
      cons_last_month - cons_12m / 12.0::DOUBLE AS change_in_monthlyconsumption,
      coalesce(CASE WHEN cons_12m <> 0 THEN (cons_last_month - cons_12m / 12.0::DOUBLE) / (cons_12m / 12.0::DOUBLE) * 100 END, 0.0)
        AS percentage_change_monthlyconsumption"""
    full = f"""
    SELECT m.*, x.offpeak_diff_dec_january_energy, x.offpeak_diff_dec_january_power, {consumption},
      datediff('day', date_activ, coalesce(date_end, current_date))::INTEGER AS tenure,
      x.max_price_change_offpeak, x.max_price_change_peak, x.max_price_change_midpeak
    FROM ({merged}) m JOIN ({changes}) x USING (id)
    """
    features = ", ".join(
        [
            "offpeak_diff_dec_january_energy", "offpeak_diff_dec_january_power", "consumption_growth_12m",
            "consistency_flag", "average_monthly_consumption_12m", "change_in_monthlyconsumption",
            "percentage_change_monthlyconsumption", "tenure", "max_price_change_offpeak", "max_price_change_peak",
            "max_price_change_midpeak",
        ]
    )
    client_cols = ", ".join(f.name for f in CLIENT_SCHEMA.fields)
    row_max = f"""
      CASE WHEN p.price_off_peak_var IS NULL THEN p.price_off_peak_fix WHEN p.price_off_peak_fix IS NULL THEN p.price_off_peak_var
           ELSE greatest(p.price_off_peak_var, p.price_off_peak_fix) END AS max_price_change_offpeak,
      CASE WHEN p.price_peak_var IS NULL THEN p.price_peak_fix WHEN p.price_peak_fix IS NULL THEN p.price_peak_var
           ELSE greatest(p.price_peak_var, p.price_peak_fix) END AS max_price_change_peak,
      CASE WHEN p.price_mid_peak_var IS NULL THEN p.price_mid_peak_fix WHEN p.price_mid_peak_fix IS NULL THEN p.price_mid_peak_var
           ELSE greatest(p.price_mid_peak_var, p.price_mid_peak_fix) END AS max_price_change_midpeak"""
    sensitivity = ", ".join(
        f"avg({c}) AS avg_{c}"
        for c in [
            "offpeak_diff_dec_january_energy", "offpeak_diff_dec_january_power", "mean_year_price_p1",
            "mean_year_price_p2", "mean_year_price_p3", "price_off_peak_var_std", "price_off_peak_fix_std",
        ]
    )
    return {
        "customer_price_table": merged,
        "merged_csv_export": f"SELECT {client_cols}, month_year FROM ({merged}) m",
        "feature_table": f"SELECT id, {features} FROM ({full}) f",
        "feature_table_price_rows": f"SELECT f.id, {row_max} FROM ({full}) f JOIN ({CLEAN_PRICES_SQL}) p USING (id)",
        "consumption_features": f"SELECT id, {consumption} FROM (SELECT DISTINCT * FROM client_data) c",
        "tenure_days": f"""SELECT id, datediff('day', {_parse_sql('date_activ')},
                             coalesce({_parse_sql('date_end')}, current_date))::INTEGER AS tenure
                           FROM (SELECT DISTINCT * FROM client_data) c""",
        "price_sensitivity_summary": f"SELECT churn, count(*)::BIGINT AS customers, {sensitivity} FROM ({full}) f GROUP BY churn",
        "churn_by_price_delta_decile": f"""
            SELECT decile::INTEGER AS decile, count(*)::BIGINT AS customers, min(d) AS min_delta, max(d) AS max_delta,
                   count(*) FILTER (WHERE churn = 1)::BIGINT AS churned, count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
            FROM (SELECT churn, offpeak_diff_dec_january_energy AS d,
                         ntile(10) OVER (ORDER BY offpeak_diff_dec_january_energy, id COLLATE "C") AS decile
                  FROM ({full}) f WHERE offpeak_diff_dec_january_energy IS NOT NULL) x GROUP BY decile""",
    }


def _parse_sql(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
    )


FEATURE_SQL = _feature_sql()
