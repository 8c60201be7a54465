"""Data-quality jobs: audits, summaries, correlations and profiles of the raw tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions.dates import is_invalid_date, is_unpadded_date
from churnlens.operators import profile as prof
from churnlens.operators import stats
from churnlens.operators.customers import distinct_customers
from churnlens.operators.prices import mean_std_columns, window_mean_columns
from churnlens.plans.featuring import build_feature_table
from churnlens.plans.pricing import customer_price_table
from churnlens.sources.tables import CLIENT, CLIENT_DATE_COLUMNS, PRICE, UPDATES, read_client, read_price, table_path
from churnlens.sources.workspace import cut_lineage, output_path, write_table

# Categorical customer columns of the association table, in pair order.
CATEGORICAL_COLUMNS = ["channel_sales", "origin_up", "has_gas", "churn"]


def _raw(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return {CLIENT: read_client(spark, source), PRICE: read_price(spark, source)}


def column_audit(spark: SparkSession, source: str) -> DataFrame:
    """Position, type and non-null count of every raw column."""
    # As stored: columns that no schema here declares are part of the audit.
    return stats.column_audit({t: spark.read.parquet(table_path(source, t)) for t in (CLIENT, PRICE, UPDATES)})


def date_parse_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per date column: rows, missing, valid but unpadded, and invalid values."""
    parts = []
    for table, df, cols in [
        (CLIENT, read_client(spark, source), CLIENT_DATE_COLUMNS),
        (PRICE, read_price(spark, source), ["price_date"]),
    ]:
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[
                F.struct(
                    F.count(F.when(F.col(c).isNull(), 1)).alias("missing"),
                    F.count(F.when(is_unpadded_date(c), 1)).alias("unpadded"),
                    F.count(F.when(is_invalid_date(c), 1)).alias("invalid"),
                ).alias(c)
                for c in cols
            ],
        )
        long = agg.unpivot(["rows"], cols, "column", "s")
        parts.append(
            long.select(
                F.concat(F.lit(f"{table}."), F.col("column")).alias("column"),
                "rows",
                F.col("s.missing").alias("missing"),
                F.col("s.unpadded").alias("unpadded"),
                F.col("s.invalid").alias("invalid"),
            )
        )
    return parts[0].unionByName(parts[1])


def describe_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Count, mean, std, min, exact quartiles and max of every numeric customer column."""
    return stats.describe_numeric(distinct_customers(read_client(spark, source)))


def describe_numeric_approx(spark: SparkSession, source: str, accuracy: int = 10_000) -> DataFrame:
    """The numeric summary with approximate quartiles, for very large tables."""
    return stats.describe_numeric(distinct_customers(read_client(spark, source)), approx_accuracy=accuracy)


def column_skewness(spark: SparkSession, source: str) -> DataFrame:
    """Bias-adjusted skewness of every numeric customer column."""
    return stats.column_skewness(distinct_customers(read_client(spark, source)))


def correlation_matrix(spark: SparkSession, source: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Pearson r of every ordered pair of numeric feature-table columns."""
    return stats.correlation_matrix(build_feature_table(spark, source, as_of))


def spearman_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Spearman rank correlation between numeric customer columns, over complete rows."""
    return stats.spearman_correlation(distinct_customers(read_client(spark, source)))


def cramers_v(spark: SparkSession, source: str) -> DataFrame:
    """Cramer's V between the categorical customer columns."""
    return stats.cramers_v(distinct_customers(read_client(spark, source)), CATEGORICAL_COLUMNS)


def profile_overview(spark: SparkSession, source: str) -> DataFrame:
    """Rows, columns by type, missing cells and repeated rows per raw table."""
    return prof.profile_overview(_raw(spark, source))


def profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Per-column profile of the raw tables."""
    return prof.profile_columns(_raw(spark, source))


def profile_distinct_approx(spark: SparkSession, source: str) -> DataFrame:
    """Approximate distinct values per raw column."""
    return prof.profile_distinct_approx(_raw(spark, source))


def profile_frequencies(spark: SparkSession, source: str, k: int = 10) -> DataFrame:
    """The k most frequent values of each raw column."""
    return prof.profile_frequencies(_raw(spark, source), k)


def profile_histograms(spark: SparkSession, source: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of every numeric raw column."""
    return prof.profile_histograms(_raw(spark, source), bins)


def profile_missing(spark: SparkSession, source: str) -> DataFrame:
    """Patterns of missing columns and their row counts."""
    return prof.profile_missing(_raw(spark, source))


def profile_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Price rows repeated exactly, with their number of copies."""
    return prof.profile_duplicates(read_price(spark, source))


def profile_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Data-quality alerts per customer column."""
    return prof.profile_alerts(read_client(spark, source))


def _merged(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    # Stored once: the audits and profiles read it several times.
    return {"customer_price_table": cut_lineage(customer_price_table(spark, source))}


def merged_column_audit(spark: SparkSession, source: str) -> DataFrame:
    """Position, type and non-null count of every column of the customers merged with their price features."""
    return stats.column_audit(_merged(spark, source))


def merged_profile_columns(spark: SparkSession, source: str) -> DataFrame:
    """Per-column profile of the customers merged with their price features, numbers and text."""
    return prof.profile_columns(_merged(spark, source))


def merged_table_profile(spark: SparkSession, source: str) -> DataFrame:
    """Audit and profile of the merged customer and price table before features are built on it. Also writes which columns are
    missing together, and the correlations of the numeric columns."""
    # Stored once, as the profile passes over its rows many times.
    merged = cut_lineage(customer_price_table(spark, source))
    out = output_path(spark, source)
    write_table(prof.profile_missing({"merged": merged}).drop("table_name"), f"{out}/merged_missing")
    write_table(stats.correlation_matrix(merged), f"{out}/merged_correlations")
    return prof.column_profile(merged, window_mean_columns() + mean_std_columns())


# Reference SQL (DuckDB, views named after the raw tables). Column lists come from the schemas.
def _client_numeric() -> list[str]:
    from churnlens.sources.tables import CLIENT_SCHEMA

    return [f.name for f in CLIENT_SCHEMA.fields if f.dataType.simpleString() in ("int", "bigint", "double")]


def _long_sql(table: str, cols: list[str], distinct: bool) -> str:
    src = f"(SELECT DISTINCT * FROM {table})" if distinct else table
    return " UNION ALL ".join(f"SELECT '{c}' AS \"column\", {c}::DOUBLE AS value FROM {src} t" for c in cols)


DESCRIBE_NUMERIC_SQL = f"""
SELECT "column", count(value)::BIGINT AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM ({_long_sql('client_data', _client_numeric(), True)}) l GROUP BY "column"
"""

COLUMN_SKEWNESS_SQL = f"""
SELECT "column", count(value)::BIGINT AS n,
       CASE WHEN count(value) < 3 THEN NULL WHEN min(value) = max(value) THEN 0.0 ELSE skewness(value) END AS skewness
FROM ({_long_sql('client_data', _client_numeric(), True)}) l GROUP BY "column"
"""

DATE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}.{c}' AS "column", count(*)::BIGINT AS rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS missing,
       count(*) FILTER (WHERE d IS NOT NULL AND NOT regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'))::BIGINT AS unpadded,
       count(*) FILTER (WHERE {c} IS NOT NULL AND d IS NULL)::BIGINT AS invalid
    FROM (SELECT {c}, CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                      THEN try_strptime({c}, '%Y-%m-%d') END AS d FROM {t}) x"""
    for t, c in [("client_data", c) for c in CLIENT_DATE_COLUMNS] + [("price_data", "price_date")]
)

PROFILE_OVERVIEW_SQL = """
SELECT 'client_data' AS table_name, (SELECT count(*) FROM client_data)::BIGINT AS rows, 26 AS columns,
       18 AS numeric_columns, 8 AS text_columns,
       (SELECT sum(""" + " + ".join(f"({c} IS NULL)::INT" for c in [f.name for f in __import__('churnlens.sources.tables', fromlist=['x']).CLIENT_SCHEMA.fields]) + """) FROM client_data)::BIGINT AS missing_cells,
       ((SELECT count(*) FROM client_data) - (SELECT count(*) FROM (SELECT DISTINCT * FROM client_data)))::BIGINT AS duplicate_rows
UNION ALL
SELECT 'price_data', (SELECT count(*) FROM price_data)::BIGINT, 8, 6, 2,
       (SELECT sum((id IS NULL)::INT + (price_date IS NULL)::INT + (price_off_peak_var IS NULL)::INT + (price_peak_var IS NULL)::INT
                   + (price_mid_peak_var IS NULL)::INT + (price_off_peak_fix IS NULL)::INT + (price_peak_fix IS NULL)::INT
                   + (price_mid_peak_fix IS NULL)::INT) FROM price_data)::BIGINT,
       ((SELECT count(*) FROM price_data) - (SELECT count(*) FROM (SELECT DISTINCT * FROM price_data)))::BIGINT
"""

PROFILE_DUPLICATES_SQL = """
SELECT *, count(*)::BIGINT AS occurrences FROM price_data GROUP BY ALL HAVING count(*) > 1
"""

CRAMERS_V_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, n::BIGINT AS n,
       CASE WHEN least(r, c) >= 2 THEN sqrt(greatest(n * (s - 1), 0) / (n * (least(r, c) - 1))) END AS v
    FROM (SELECT sum(o) AS n, sum(o * o / (rt * ct)) AS s, count(DISTINCT x) AS r, count(DISTINCT y) AS c
          FROM (SELECT x, y, o, sum(o) OVER (PARTITION BY x) AS rt, sum(o) OVER (PARTITION BY y) AS ct
                FROM (SELECT {a}::VARCHAR AS x, {b}::VARCHAR AS y, count(*) AS o FROM (SELECT DISTINCT * FROM client_data)
                      WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY 1, 2) g) w) z"""
    for i, a in enumerate(CATEGORICAL_COLUMNS)
    for b in CATEGORICAL_COLUMNS[i + 1 :]
)


def _column_audit_sql() -> str:
    from churnlens.sources.tables import SCHEMAS

    parts = []
    for t in (CLIENT, PRICE, UPDATES):
        for i, f in enumerate(SCHEMAS[t].fields, start=1):
            parts.append(
                f"""SELECT '{t}' AS table_name, {i} AS position, '{f.name}' AS "column",
                           '{f.dataType.simpleString()}' AS data_type, count({f.name})::BIGINT AS non_null FROM {t}"""
            )
    return " UNION ALL ".join(parts)


def _missing_sql() -> str:
    from churnlens.sources.tables import SCHEMAS

    parts = []
    for t in (CLIENT, PRICE):
        names = [f.name for f in SCHEMAS[t].fields]
        pattern = "concat_ws(',', " + ", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in names) + ")"
        parts.append(f"SELECT '{t}' AS table_name, {pattern} AS pattern, count(*)::BIGINT AS rows FROM {t} GROUP BY 2")
    return " UNION ALL ".join(parts)


COLUMN_AUDIT_SQL = _column_audit_sql()
PROFILE_MISSING_SQL = _missing_sql()


def _numeric_long_sql(include_nan: bool) -> str:
    from churnlens.sources.tables import SCHEMAS

    parts = []
    for t in (CLIENT, PRICE):
        for f in SCHEMAS[t].fields:
            if f.dataType.simpleString() in ("int", "bigint", "double"):
                v = f"{f.name}::DOUBLE"
                cond = "" if include_nan else f" WHERE {f.name} IS NOT NULL AND NOT isnan({f.name}::DOUBLE)"
                parts.append(f"""SELECT '{t}' AS table_name, '{f.name}' AS "column", {v} AS value FROM {t}{cond}""")
    return " UNION ALL ".join(parts)


PROFILE_HISTOGRAMS_SQL = f"""
WITH v AS ({_numeric_long_sql(False)}),
r AS (SELECT table_name, "column", min(value) AS lo, max(value) AS hi, CASE WHEN min(value) = max(value) THEN 1 ELSE 10 END AS nb
      FROM v GROUP BY ALL),
g AS (SELECT r.*, b.bin FROM r, LATERAL (SELECT unnest(range(1, nb + 1)) AS bin) b),
c AS (SELECT v.table_name, v."column",
             CASE WHEN r.nb = 1 THEN 1 ELSE least(floor((value - lo) / ((hi - lo) / 10)) + 1, 10) END::INTEGER AS bin,
             count(*) AS k
      FROM v JOIN r USING (table_name, "column") GROUP BY ALL)
SELECT g.table_name, g."column", g.bin::INTEGER AS bin,
       CASE WHEN nb = 1 THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 10) END AS lower,
       CASE WHEN nb = 1 OR g.bin = 10 THEN hi ELSE lo + g.bin * ((hi - lo) / 10) END AS upper,
       coalesce(k, 0)::BIGINT AS count
FROM g LEFT JOIN c ON c.table_name = g.table_name AND c."column" = g."column" AND c.bin = g.bin
"""


def _profile_columns_sql() -> str:
    from churnlens.sources.tables import SCHEMAS

    num = f"""
    SELECT table_name, "column", count(DISTINCT value)::BIGINT AS distinct, count(*) FILTER (WHERE value IS NULL)::BIGINT AS missing,
      count(*) FILTER (WHERE value = 0 AND NOT isnan(value))::BIGINT AS zeros,
      count(*) FILTER (WHERE value < 0 AND NOT isnan(value))::BIGINT AS negatives,
      count(*) FILTER (WHERE isnan(value))::BIGINT AS nans,
      min(value) FILTER (WHERE NOT isnan(value)) AS min, max(value) FILTER (WHERE NOT isnan(value)) AS max,
      quantile_cont(value, 0.05) FILTER (WHERE NOT isnan(value)) AS p05,
      quantile_cont(value, 0.95) FILTER (WHERE NOT isnan(value)) AS p95,
      quantile_cont(value, 0.75) FILTER (WHERE NOT isnan(value)) - quantile_cont(value, 0.25) FILTER (WHERE NOT isnan(value)) AS iqr,
      CASE WHEN count(value) FILTER (WHERE NOT isnan(value)) >= 4
                AND min(value) FILTER (WHERE NOT isnan(value)) < max(value) FILTER (WHERE NOT isnan(value))
           THEN kurtosis(value) FILTER (WHERE NOT isnan(value)) END AS kurtosis,
      NULL::INTEGER AS min_length, NULL::INTEGER AS max_length, NULL::DOUBLE AS mean_length
    FROM ({_numeric_long_sql(True)}) v GROUP BY ALL"""
    parts = []
    for t in (CLIENT, PRICE):
        for f in SCHEMAS[t].fields:
            if f.dataType.simpleString() == "string":
                parts.append(f"""SELECT '{t}' AS table_name, '{f.name}' AS "column", {f.name} AS value FROM {t}""")
    text = f"""
    SELECT table_name, "column", count(DISTINCT value)::BIGINT, count(*) FILTER (WHERE value IS NULL)::BIGINT,
      NULL::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE,
      min(length(value))::INTEGER, max(length(value))::INTEGER, avg(length(value))
    FROM ({' UNION ALL '.join(parts)}) s GROUP BY ALL"""
    return f"{num} UNION ALL {text}"


PROFILE_COLUMNS_SQL = _profile_columns_sql()
