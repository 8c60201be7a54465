"""Jobs over the contract change feed: its audit and the customer-table upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import history
from churnlens.operators import updates as ops
from churnlens.operators.ingest import clean_client, clean_prices, split_client
from churnlens.operators.prices import monthly_offpeak_price
from churnlens.plans.cleaning import CLEAN_CLIENT, CLEAN_CLIENT_SQL, _parse
from churnlens.sources.tables import read_client, read_price, read_updates
from churnlens.sources.workspace import output_path, write_and_read, write_table


def update_feed_audit(spark: SparkSession, source: str) -> DataFrame:
    """Replays, unknown customers, unusable values and late arrivals per field; unusable updates are
    written to a quarantine table with the reason."""
    audit, quarantine = ops.update_feed_audit(read_updates(spark, source), read_client(spark, source))
    write_table(quarantine, f"{output_path(spark, source)}/contract_updates_quarantine")
    return audit


def client_snapshot_upsert(spark: SparkSession, source: str, table: str | None = None) -> DataFrame:
    """Merges the change feed into the clean customer table and returns the table.

    Every run starts from the current snapshot, so new customers are there, applies the latest change
    of each field, and replaces the table. A second run with the same inputs changes nothing. The write
    reads the raw tables only, never the table it replaces: after a crash the next run restores it whole.
    """
    path = table or f"{output_path(spark, source)}/{CLEAN_CLIENT}"
    clean, rejected = split_client(read_client(spark, source))
    write_table(rejected, f"{path}_quarantine")
    return write_and_read(ops.apply_changes(clean, ops.latest_changes(read_updates(spark, source), clean)), path)


def contract_history(spark: SparkSession, source: str) -> DataFrame:
    """Writes and returns the dated periods of every contract field of the clean customers, for looking up past states."""
    states = history.contract_states(clean_client(read_client(spark, source)), read_updates(spark, source))
    return write_and_read(history.contract_periods(states), f"{output_path(spark, source)}/contract_history")


def notice_after_price_change(spark: SparkSession, source: str) -> DataFrame:
    """Share of customers who give notice within three months, per price month and direction of the price change."""
    return history.notice_after_price_change(monthly_offpeak_price(clean_prices(read_price(spark, source))), read_updates(spark, source))


# Reference SQL (DuckDB, views named after the raw tables).
UPDATE_FEED_AUDIT_SQL = """
WITH u AS (SELECT DISTINCT * FROM contract_updates),
t AS (
  SELECT u.*, u.id NOT IN (SELECT id FROM client_data) AS unknown,
    CASE WHEN new_value IS NULL THEN FALSE
         WHEN field IN ('date_end', 'date_renewal', 'date_modif_prod') THEN NOT coalesce(
              regexp_full_match(new_value, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(new_value, '%Y-%m-%d') IS NOT NULL, FALSE)
         WHEN field = 'has_gas' THEN new_value NOT IN ('t', 'f')
         WHEN field = 'churn' THEN new_value NOT IN ('1', '0')
         WHEN field = 'channel_sales' THEN FALSE
         ELSE TRUE END AS bad
  FROM u)
SELECT t.field, r.rows, (r.rows - count(DISTINCT update_id))::BIGINT AS replays,
  count(DISTINCT update_id) FILTER (WHERE unknown)::BIGINT AS unknown_customer,
  count(DISTINCT update_id) FILTER (WHERE new_value IS NULL)::BIGINT AS null_value,
  count(DISTINCT update_id) FILTER (WHERE bad)::BIGINT AS unparseable,
  count(DISTINCT update_id) FILTER (WHERE ingested_at - changed_at > INTERVAL 24 HOUR)::BIGINT AS late
FROM t JOIN (SELECT field, count(*)::BIGINT AS rows FROM contract_updates GROUP BY field) r ON r.field = t.field
GROUP BY t.field, r.rows
"""

CONTRACT_HISTORY_SQL = f"""
WITH c AS ({CLEAN_CLIENT_SQL}),
u AS (SELECT id, field, changed_at, arg_max(coalesce(v, chr(1)), update_id) AS v
      FROM (SELECT DISTINCT id, field, changed_at, update_id,
              CASE WHEN field IN ('date_end', 'date_renewal', 'date_modif_prod') THEN strftime({_parse('new_value')}, '%Y-%m-%d')
                   WHEN field = 'has_gas' THEN CASE new_value WHEN 't' THEN '1' WHEN 'f' THEN '0' END
                   WHEN field = 'churn' THEN CASE WHEN new_value IN ('1', '0') THEN new_value END
                   ELSE new_value END AS v
            FROM contract_updates)
      WHERE id IN (SELECT id FROM c) GROUP BY id, field, changed_at),
s AS (SELECT id, field, NULL::TIMESTAMPTZ AS since, v FROM (
        SELECT id, unnest(['date_end', 'date_renewal', 'date_modif_prod', 'channel_sales', 'has_gas', 'churn']) AS field,
               unnest([strftime(date_end, '%Y-%m-%d'), strftime(date_renewal, '%Y-%m-%d'), strftime(date_modif_prod, '%Y-%m-%d'),
                       channel_sales, has_gas::VARCHAR, churn::VARCHAR]) AS v FROM c)
      UNION ALL SELECT id, field, changed_at, nullif(v, chr(1)) FROM u),
b AS (SELECT *, row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w AS begins FROM s
      WINDOW w AS (PARTITION BY id, field ORDER BY since NULLS FIRST))
SELECT id, field, (row_number() OVER w)::INTEGER AS period, v AS value, since AT TIME ZONE 'UTC' AS valid_from,
  lead(since AT TIME ZONE 'UTC') OVER w AS valid_to
FROM b WHERE begins WINDOW w AS (PARTITION BY id, field ORDER BY since NULLS FIRST)
"""

NOTICE_AFTER_PRICE_CHANGE_SQL = f"""
WITH p AS (SELECT DISTINCT id, {_parse('price_date')} AS d, CASE WHEN NOT isnan(price_off_peak_var) THEN price_off_peak_var END AS v,
                  CASE WHEN NOT isnan(price_peak_var) THEN price_peak_var END, CASE WHEN NOT isnan(price_mid_peak_var) THEN price_mid_peak_var END,
                  CASE WHEN NOT isnan(price_off_peak_fix) THEN price_off_peak_fix END, CASE WHEN NOT isnan(price_peak_fix) THEN price_peak_fix END,
                  CASE WHEN NOT isnan(price_mid_peak_fix) THEN price_mid_peak_fix END FROM price_data),
m AS (SELECT id, d, avg(v) AS v FROM p WHERE d IS NOT NULL GROUP BY id, d HAVING avg(v) IS NOT NULL),
k AS (SELECT id, d, v - lag(v) OVER (PARTITION BY id ORDER BY d) AS change FROM m),
n AS (SELECT k.*, EXISTS (SELECT 1 FROM contract_updates u WHERE u.id = k.id AND field = 'churn' AND new_value = '1'
        AND date_trunc('month', changed_at AT TIME ZONE 'UTC')
            BETWEEN date_trunc('month', d) AND date_trunc('month', d) + INTERVAL 2 MONTH) AS noticed
      FROM k WHERE change IS NOT NULL)
SELECT d AS price_date, CASE WHEN change > 1e-9 THEN 'rise' WHEN change < -1e-9 THEN 'fall' ELSE 'same' END AS direction,
  count(*)::BIGINT AS customers, count(*) FILTER (WHERE noticed)::BIGINT AS noticed, count(*) FILTER (WHERE noticed) / count(*) AS notice_rate
FROM n GROUP BY ALL
"""
