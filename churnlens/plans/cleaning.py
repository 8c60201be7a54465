"""Ingestion jobs: validate the raw exports, quarantine bad rows, write clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators.ingest import split_client, split_prices
from churnlens.sources.tables import read_client, read_price
from churnlens.sources.workspace import output_path, write_and_read, write_table

CLEAN_CLIENT = "client_clean"
CLEAN_PRICE = "price_clean"


def ingest_client_data(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Clean customer table, one row per customer; rejected lines go to a quarantine table."""
    out = out or output_path(spark, source)
    clean, rejected = split_client(read_client(spark, source))
    write_table(rejected, f"{out}/{CLEAN_CLIENT}_quarantine")
    return write_and_read(clean, f"{out}/{CLEAN_CLIENT}")


def ingest_price_data(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Clean price table; rows with a missing or invalid date go to a quarantine table."""
    out = out or output_path(spark, source)
    clean, rejected = split_prices(read_price(spark, source))
    write_table(rejected, f"{out}/{CLEAN_PRICE}_quarantine")
    return write_and_read(clean, f"{out}/{CLEAN_PRICE}")


# Reference SQL (DuckDB, views named after the raw tables).
def _parse(c: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
        f"THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
    )


_DATES = ["date_activ", "date_end", "date_modif_prod", "date_renewal"]

CLEAN_CLIENT_SQL = f"""
SELECT DISTINCT id, channel_sales, cons_12m, cons_gas_12m, cons_last_month,
  {_parse('date_activ')} AS date_activ, {_parse('date_end')} AS date_end,
  {_parse('date_modif_prod')} AS date_modif_prod, {_parse('date_renewal')} AS date_renewal,
  forecast_cons_12m, forecast_cons_year, forecast_discount_energy, forecast_meter_rent_12m,
  forecast_price_energy_off_peak, forecast_price_energy_peak, forecast_price_pow_off_peak,
  CASE has_gas WHEN 't' THEN 1 WHEN 'f' THEN 0 END::INTEGER AS has_gas, imp_cons, margin_gross_pow_ele,
  margin_net_pow_ele, nb_prod_act, net_margin, num_years_antig, origin_up, pow_max, churn
FROM client_data
WHERE has_gas IN ('t', 'f') AND churn IS NOT NULL
  AND {' AND '.join(f"({c} IS NULL OR {_parse(c)} IS NOT NULL)" for c in _DATES)}
"""

INGEST_CLIENT_DATA_SQL = CLEAN_CLIENT_SQL
