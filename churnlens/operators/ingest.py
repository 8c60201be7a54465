"""Validation and normalisation of the raw exports.

Rows that break a rule are not dropped silently: they go to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.dates import is_invalid_date, parse_date
from churnlens.functions.numeric import nan_to_null
from churnlens.operators.customers import gas_flag
from churnlens.operators.prices import DEALT_BY
from churnlens.sources.tables import CLIENT_DATE_COLUMNS, CLIENT_SCHEMA, PRICE_COLUMNS, PRICE_SCHEMA

#: A customer with more price rows than this is spread over several tasks.
MANY_PRICE_ROWS = 10_000


def client_reject_reason(df: DataFrame):
    """Comma-separated reasons a customer line is rejected; NULL when the line is valid."""
    checks = [
        F.when(gas_flag().isNull(), F.lit("has_gas not 't' or 'f'")),
        F.when(F.col("churn").isNull(), F.lit("churn missing")),
    ] + [F.when(is_invalid_date(c), F.lit(f"{c} not a valid date")) for c in CLIENT_DATE_COLUMNS]
    reasons = F.concat_ws(", ", *checks)
    return F.when(reasons != "", reasons)


def split_client(client: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean customers, rejected lines with a reason).

    Clean customers keep every column in table order; the four dates become dates and ``has_gas``
    becomes 1 / 0. Repeated lines count once.
    """
    tagged = client.withColumn("_reason", client_reject_reason(client))
    valid = tagged.where(F.col("_reason").isNull()).dropDuplicates(["id"])
    clean = valid.select(
        *[
            parse_date(f.name).alias(f.name)
            if f.name in CLIENT_DATE_COLUMNS
            else gas_flag().alias("has_gas")
            if f.name == "has_gas"
            else F.col(f.name)
            for f in CLIENT_SCHEMA.fields
        ]
    )
    rejected = tagged.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return clean, rejected


def clean_client(client: DataFrame) -> DataFrame:
    return split_client(client)[0]


def normalise_prices(price: DataFrame) -> DataFrame:
    """Price rows with ``price_date`` parsed (NULL when invalid) and not-a-number prices as NULL."""
    return price.select(
        "id",
        parse_date("price_date").alias("price_date"),
        *[nan_to_null(c).alias(c) for c in PRICE_COLUMNS],
        F.col("price_date").alias("_price_date_text"),
    )


def _valid_prices(price: DataFrame) -> DataFrame:
    return normalise_prices(price).where(F.col("price_date").isNotNull()).drop("_price_date_text")


def split_prices(price: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean price rows, rejected rows with a reason).

    Clean rows have a valid date; exact repeats after normalisation count once, while rows that
    share a customer and month but differ in a price are all kept.
    """
    clean = _valid_prices(price).dropDuplicates()
    rejected = price.where(parse_date("price_date").isNull()).withColumn(
        "reason",
        F.when(F.col("price_date").isNull(), F.lit("price_date missing")).otherwise(
            F.lit("price_date not a valid date")
        ),
    )
    return clean, rejected


def clean_prices(price: DataFrame) -> DataFrame:
    return split_prices(price)[0]


def clean_prices_by_customer(price: DataFrame, many: int = MANY_PRICE_ROWS) -> DataFrame:
    """The rows of ``clean_prices``, dealt to tasks by customer, so that aggregates per customer shuffle one row for each.

    A customer with more than ``many`` rows is dealt by month as well, so that no task gets all of them. The added column
    ``_dealt_by`` is that month, NULL for all others; aggregates per customer and month group by it too.
    """
    # At most one customer for every ``many`` rows.
    large = price.groupBy("id").agg(F.count("*").alias("_rows")).where(F.col("_rows") > many)
    valid = _valid_prices(price).join(F.broadcast(large), "id", "left")
    dealt = valid.withColumn(DEALT_BY, F.when(F.col("_rows").isNotNull(), F.col("price_date"))).drop("_rows")
    return dealt.repartition("id", DEALT_BY).dropDuplicates()


assert [f.name for f in PRICE_SCHEMA.fields][2:] == PRICE_COLUMNS
