"""Ingestion rules and the latest-wins merge of the contract change feed, on made-up rows."""

import datetime as dt

from pyspark.sql import functions as F
from churnlens.operators.ingest import split_client, split_prices
from churnlens.sources.tables import CLIENT_SCHEMA, PRICE_SCHEMA

T = dt.datetime


def client_rows(spark, rows):
    full = []
    for r in rows:
        base = {f.name: None for f in CLIENT_SCHEMA.fields}
        base.update(r)
        full.append(tuple(base[f.name] for f in CLIENT_SCHEMA.fields))
    return spark.createDataFrame(full, CLIENT_SCHEMA)


def test_client_validation_and_quarantine(spark):
    # Made-up customers: one clean line repeated, and one line per rule broken.
    df = client_rows(
        spark,
        [
            {"id": "a", "has_gas": "t", "churn": 0, "date_activ": "2012-3-7", "date_end": None},
            {"id": "a", "has_gas": "t", "churn": 0, "date_activ": "2012-3-7", "date_end": None},
            {"id": "b", "has_gas": "T", "churn": 0},
            {"id": "c", "has_gas": "f", "churn": None},
            {"id": "d", "has_gas": "f", "churn": 1, "date_end": "2015-02-30"},
            {"id": "e", "has_gas": "f", "churn": 1, "date_renewal": "2015-03-07 "},
            {"id": "f", "has_gas": "f", "churn": 1, "channel_sales": "MISSING"},
        ],
    )
    clean, rejected = split_client(df)
    got = {r["id"]: r for r in clean.collect()}
    assert set(got) == {"a", "f"}
    assert got["a"]["date_activ"] == dt.date(2012, 3, 7) and got["a"]["has_gas"] == 1
    assert got["f"]["channel_sales"] == "MISSING" and got["f"]["has_gas"] == 0
    reasons = {r["id"]: r["reason"] for r in rejected.collect()}
    assert set(reasons) == {"b", "c", "d", "e"}
    assert "has_gas" in reasons["b"] and "churn" in reasons["c"]
    assert "date_end" in reasons["d"] and "date_renewal" in reasons["e"]
    assert clean.columns == [f.name for f in CLIENT_SCHEMA.fields]


def test_price_normalisation_merges_repeats(spark):
    nan = float("nan")
    rows = [
        ("a", "2015-03-01", 0.1, nan, 0.0, 40.0, 0.0, 0.0),
        ("a", "2015-3-1", 0.1, None, 0.0, 40.0, 0.0, 0.0),
        ("a", "2015-03-01", 0.2, 0.0, 0.0, 40.0, 0.0, 0.0),
        ("a", None, 0.2, 0.0, 0.0, 40.0, 0.0, 0.0),
        ("a", "01-08-2015", 0.2, 0.0, 0.0, 40.0, 0.0, 0.0),
    ]
    clean, rejected = split_prices(spark.createDataFrame(rows, PRICE_SCHEMA))
    assert clean.count() == 2
    assert rejected.count() == 2
    assert clean.where(F.isnan("price_peak_var")).count() == 0
