"""Customer-level reads of the raw snapshot and churn broken down by segment and cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.dates import parse_date


def distinct_customers(client: DataFrame) -> DataFrame:
    """One row per customer. Lines that share an id are exact copies in the export, so keeping one
    row per id removes the repeats with a shuffle on the key alone."""
    return client.dropDuplicates(["id"])


def gas_flag(c: str | Column = "has_gas") -> Column:
    """1 for exactly 't', 0 for exactly 'f', NULL for anything else."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == "t", 1).when(c == "f", 0).cast("int")


def _rates(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("churn") == 1, 1)).alias("churned"),
    ).withColumn("churn_rate", F.col("churned") / F.col("customers"))


def first_rows(df: DataFrame, order: list[str], n: int) -> DataFrame:
    """The first ``n`` rows in the order of these columns, then of all others, with their ``position`` from 1."""
    keys = order + [c for c in df.columns if c not in order]
    # Each task keeps n rows; the window numbers these few.
    position = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*keys))
    return df.orderBy(*keys).limit(n).select(position.cast("int").alias("position"), "*")


def label_distribution(client: DataFrame, label: str = "churn") -> DataFrame:
    """Customers and percentage per label value, NULL included as its own row."""
    counts = distinct_customers(client).groupBy(label).agg(F.count(F.lit(1)).alias("customers"))
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select(
        F.col(label).cast("int").alias(label),
        "customers",
        (F.lit(100.0) * F.col("customers") / total).alias("pct"),
    )


def churn_rate_by(client: DataFrame, segment: str) -> DataFrame:
    """Churn rate per exact segment text, ranked from the highest rate.

    Ties go to the segment with more customers, then to the smaller text. Customers without a label
    or a segment are left out.
    """
    rows = distinct_customers(client).where(F.col("churn").isNotNull() & F.col(segment).isNotNull())
    rates = _rates(rows, [segment])
    order = Window.orderBy(F.desc("churn_rate"), F.desc("customers"), F.asc(segment))
    return rates.withColumn("rank", F.row_number().over(order).cast("int")).select(
        segment, "customers", "churned", "churn_rate", "rank"
    )


def churn_rate_by_channel(client: DataFrame) -> DataFrame:
    return churn_rate_by(client, "channel_sales")


def churn_rate_by_origin(client: DataFrame) -> DataFrame:
    return churn_rate_by(client, "origin_up")


def churn_rate_by_gas(client: DataFrame) -> DataFrame:
    """Churn rate of gas (1) and non-gas (0) customers; other flag spellings are left out."""
    rows = (
        distinct_customers(client)
        .where(F.col("churn").isNotNull())
        .withColumn("has_gas", gas_flag())
        .where(F.col("has_gas").isNotNull())
    )
    return _rates(rows, ["has_gas"]).select("has_gas", "customers", "churned", "churn_rate")


def churn_rate_rollup(client: DataFrame) -> DataFrame:
    """Churn rate over the cube of channel, origin and gas flag: every subtotal and the grand total.

    ``level`` is the grouping bit mask: 4 when the channel is rolled up, 2 the origin, 1 the flag.
    """
    rows = (
        distinct_customers(client)
        .withColumn("has_gas", gas_flag())
        .where(
            F.col("churn").isNotNull()
            & F.col("channel_sales").isNotNull()
            & F.col("origin_up").isNotNull()
            & F.col("has_gas").isNotNull()
        )
    )
    cube = rows.cube("channel_sales", "origin_up", "has_gas").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("churn") == 1, 1)).alias("churned"),
    )
    return cube.select(
        "level",
        "channel_sales",
        "origin_up",
        "has_gas",
        "customers",
        "churned",
        (F.col("churned") / F.col("customers")).alias("churn_rate"),
    )


def churn_by_activation_month(client: DataFrame) -> DataFrame:
    """Customers and churners per month of activation; months without activations are absent."""
    rows = (
        distinct_customers(client)
        .where(F.col("churn").isNotNull())
        .withColumn("month_year", F.trunc(parse_date("date_activ"), "month"))
        .where(F.col("month_year").isNotNull())
    )
    return _rates(rows, ["month_year"]).select("month_year", "customers", "churned", "churn_rate")


def churn_by_activation_cohort(client: DataFrame) -> DataFrame:
    """Churn rate and mean yearly consumption per activation year."""
    rows = (
        distinct_customers(client)
        .where(F.col("churn").isNotNull())
        .withColumn("cohort_year", F.year(parse_date("date_activ")).cast("int"))
        .where(F.col("cohort_year").isNotNull())
    )
    return (
        rows.groupBy("cohort_year")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("churn") == 1, 1)).alias("churned"),
            F.avg("cons_12m").alias("avg_cons_12m"),
        )
        .select(
            "cohort_year",
            "customers",
            "churned",
            (F.col("churned") / F.col("customers")).alias("churn_rate"),
            "avg_cons_12m",
        )
    )


def churn_by_tenure_band(client: DataFrame) -> DataFrame:
    """Churn rate per whole number of years as a customer."""
    rows = distinct_customers(client).where(F.col("churn").isNotNull() & F.col("num_years_antig").isNotNull())
    return _rates(rows, ["num_years_antig"]).select("num_years_antig", "customers", "churned", "churn_rate")


# Reference SQL (DuckDB, over the raw table as a view named client_data) for the queries above.
_CUSTOMERS = "(SELECT DISTINCT * FROM client_data)"

LABEL_DISTRIBUTION_SQL = f"""
SELECT churn, count(*)::BIGINT AS customers,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {_CUSTOMERS} c GROUP BY churn
"""

_RATE_SQL = """
SELECT {key}, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE churn = 1)::BIGINT AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate,
       (row_number() OVER (ORDER BY count(*) FILTER (WHERE churn = 1) / count(*) DESC,
                           count(*) DESC, {key} COLLATE "C" ASC))::INTEGER AS rank
FROM {customers} c WHERE churn IS NOT NULL AND {key} IS NOT NULL GROUP BY {key}
"""

CHURN_RATE_BY_CHANNEL_SQL = _RATE_SQL.format(key="channel_sales", customers=_CUSTOMERS)
CHURN_RATE_BY_ORIGIN_SQL = _RATE_SQL.format(key="origin_up", customers=_CUSTOMERS)

CHURN_RATE_BY_GAS_SQL = f"""
SELECT g AS has_gas, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE churn = 1)::BIGINT AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM (SELECT *, CASE has_gas WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS g FROM {_CUSTOMERS} c) x
WHERE churn IS NOT NULL AND g IS NOT NULL GROUP BY g
"""

CHURN_RATE_ROLLUP_SQL = f"""
SELECT grouping(channel_sales, origin_up, g)::INTEGER AS level, channel_sales, origin_up, g AS has_gas,
       count(*)::BIGINT AS customers, count(*) FILTER (WHERE churn = 1)::BIGINT AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM (SELECT *, CASE has_gas WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS g FROM {_CUSTOMERS} c) x
WHERE churn IS NOT NULL AND channel_sales IS NOT NULL AND origin_up IS NOT NULL AND g IS NOT NULL
GROUP BY CUBE (channel_sales, origin_up, g)
"""

# A date text is valid when it has the year-month-day shape and names a real calendar day.
PARSE_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
    "THEN try_strptime({c}, '%Y-%m-%d')::DATE END"
)

CHURN_BY_ACTIVATION_MONTH_SQL = f"""
SELECT month_year, count(*)::BIGINT AS customers, count(*) FILTER (WHERE churn = 1)::BIGINT AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM (SELECT churn, date_trunc('month', {PARSE_DATE_SQL.format(c='date_activ')})::DATE AS month_year
      FROM {_CUSTOMERS} c) x
WHERE churn IS NOT NULL AND month_year IS NOT NULL GROUP BY month_year
"""

CHURN_BY_ACTIVATION_COHORT_SQL = f"""
SELECT cohort_year, count(*)::BIGINT AS customers, count(*) FILTER (WHERE churn = 1)::BIGINT AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate, avg(cons_12m) AS avg_cons_12m
FROM (SELECT churn, cons_12m, year({PARSE_DATE_SQL.format(c='date_activ')})::INTEGER AS cohort_year
      FROM {_CUSTOMERS} c) x
WHERE churn IS NOT NULL AND cohort_year IS NOT NULL GROUP BY cohort_year
"""

CHURN_BY_TENURE_BAND_SQL = f"""
SELECT num_years_antig, count(*)::BIGINT AS customers, count(*) FILTER (WHERE churn = 1)::BIGINT AS churned,
       count(*) FILTER (WHERE churn = 1) / count(*) AS churn_rate
FROM {_CUSTOMERS} c WHERE churn IS NOT NULL AND num_years_antig IS NOT NULL GROUP BY num_years_antig
"""
