"""Incremental versions of the customer, price and contract-change jobs.

Each job reads a raw table as a file stream, keeps its state in a checkpoint under the shared
folder, and writes its result to a table. A restarted job resumes from the checkpoint: files
already processed are not read again, and replayed rows are removed by streaming deduplication,
so nothing is counted twice. Aggregates run in complete mode and each micro-batch replaces the
result table, which makes the write idempotent when a batch is retried.

Deduplication keeps every key seen. For very large feeds, use a RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``) so state lives on executor disk.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.dates import parse_date, utc_day, utc_month
from churnlens.operators.ingest import normalise_prices
from churnlens.operators.prices import mean_std_columns, price_mean_std
from churnlens.operators.updates import is_late
from churnlens.sources.tables import CLIENT, CLIENT_SCHEMA, PRICE, UPDATES, read_stream_table
from churnlens.sources.workspace import output_path


def _paths(spark: SparkSession, source: str, name: str, out: str | None) -> tuple[str, str]:
    base = f"{out.rstrip('/')}/{name}" if out else output_path(spark, source, "streams", name)
    return f"{base}/table", f"{base}/checkpoint"


def _run(stream_writer) -> None:
    query = stream_writer.trigger(availableNow=True).start()
    query.awaitTermination()


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _complete_to_table(agg: DataFrame, table: str, checkpoint: str, finish: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Runs a complete-mode aggregate; every micro-batch replaces ``table`` with the full result."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        (finish(batch) if finish else batch).write.mode("overwrite").parquet(table)

    _run(agg.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint))


CHANGE_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("change_day", T.DateType()),
        T.StructField("field", T.StringType()),
        T.StructField("updates", T.LongType()),
        T.StructField("late_updates", T.LongType()),
    ]
)


def contract_change_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Daily counts of changes per field, late arrivals included in their own day."""
    table, checkpoint = _paths(spark, source, "contract_change_counts", out)
    updates = read_stream_table(spark, source, UPDATES).dropDuplicates(["update_id"])
    agg = updates.groupBy(utc_day("changed_at").alias("change_day"), "field").agg(
        F.count(F.lit(1)).alias("updates"),
        F.count(F.when(is_late(F.col("changed_at"), F.col("ingested_at")), 1)).alias("late_updates"),
    )
    _complete_to_table(agg, table, checkpoint)
    return _read_or_empty(spark, table, CHANGE_COUNTS_SCHEMA)


NOTICE_SCHEMA = T.StructType(
    [T.StructField("month", T.DateType()), T.StructField("customers", T.LongType()), T.StructField("notices", T.LongType())]
)


def churn_notice_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Customers giving notice of leaving (a churn change to '1') per month of the change.

    The state holds notices per (month, customer); each batch reduces it to customers and
    notices per month.
    """
    table, checkpoint = _paths(spark, source, "churn_notices", out)
    notices = (
        read_stream_table(spark, source, UPDATES)
        .where((F.col("field") == "churn") & (F.col("new_value") == "1"))
        .dropDuplicates(["update_id"])
    )
    per_customer = notices.groupBy(utc_month("changed_at").alias("month"), "id").agg(F.count(F.lit(1)).alias("n"))

    def per_month(batch: DataFrame) -> DataFrame:
        return batch.groupBy("month").agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("notices"))

    _complete_to_table(per_customer, table, checkpoint, per_month)
    return _read_or_empty(spark, table, NOTICE_SCHEMA)


def client_dedup_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Each customer once, as stored; re-sent rows are dropped. New customers are appended."""
    table, checkpoint = _paths(spark, source, "client_dedup", out)
    clients = read_stream_table(spark, source, CLIENT).dropDuplicates(["id"])
    _run(clients.writeStream.outputMode("append").format("parquet").option("path", table).option("checkpointLocation", checkpoint))
    return _read_or_empty(spark, table, CLIENT_SCHEMA)


def price_features_stream(spark: SparkSession, source: str, out: str | None = None) -> DataFrame:
    """Per-customer price means and sample standard deviations, maintained as price rows arrive.

    Rows with a missing or invalid date go to a quarantine table; valid rows are normalised and
    exact repeats are dropped before they reach the aggregate state.
    """
    table, checkpoint = _paths(spark, source, "price_features", out)
    quarantine, quarantine_checkpoint = _paths(spark, source, "price_quarantine", out)
    raw = read_stream_table(spark, source, PRICE)
    rejected = raw.where(parse_date("price_date").isNull()).withColumn(
        "reason",
        F.when(F.col("price_date").isNull(), F.lit("price_date missing")).otherwise(F.lit("price_date not a valid date")),
    )
    _run(
        rejected.writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine)
        .option("checkpointLocation", quarantine_checkpoint)
    )
    valid = normalise_prices(raw).where(F.col("price_date").isNotNull()).drop("_price_date_text").dropDuplicates()
    _complete_to_table(price_mean_std(valid), table, checkpoint)
    schema = T.StructType([T.StructField("id", T.StringType())] + [T.StructField(c, T.DoubleType()) for c in mean_std_columns()])
    return _read_or_empty(spark, table, schema)


# Reference SQL (DuckDB, views named after the raw tables): each stream's final result equals a batch query.
CONTRACT_CHANGE_STREAM_SQL = """
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_day, field, count(*)::BIGINT AS updates,
       count(*) FILTER (WHERE ingested_at - changed_at > INTERVAL 24 HOUR)::BIGINT AS late_updates
FROM (SELECT DISTINCT ON (update_id) * FROM contract_updates) u GROUP BY ALL
"""

CHURN_NOTICE_STREAM_SQL = """
SELECT date_trunc('month', (changed_at AT TIME ZONE 'UTC'))::DATE AS month, count(DISTINCT id)::BIGINT AS customers,
       count(DISTINCT update_id)::BIGINT AS notices
FROM contract_updates WHERE field = 'churn' AND new_value = '1' GROUP BY 1
"""

CLIENT_DEDUP_STREAM_SQL = "SELECT DISTINCT * FROM client_data"
