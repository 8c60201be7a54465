"""Jobs whose results are worked by hand on small rows."""

import os

import pytest
from pyspark.sql import functions as F
from churnlens.operators.preprocess import fit_yeo_johnson
from churnlens.operators.stats import column_audit
from churnlens.plans import contracts, modelling
from churnlens.sources.io import read_csv_columns, read_csv_table, write_csv_table

AWKWARD = ["", " ", " lead", "trail ", "a,b", 'say "x"', '"', '""', "two\nlines", "NULL", "\\", "\\n", "é 🎉", "'", None]


def test_csv_text_comes_back_unchanged(spark, scratch):
    table = spark.createDataFrame([(i, t, float("nan") if i else None) for i, t in enumerate(AWKWARD)], "i int, t string, d double")
    write_csv_table(table, f"{scratch}/c")
    for back in (read_csv_table(spark, f"{scratch}/c", table.schema), read_csv_columns(spark, f"{scratch}/c", table.select("d", "t", "i").schema)):
        rows = back.collect()
        assert {r.i: r.t for r in rows} == dict(enumerate(AWKWARD))
        assert [r.i for r in rows if r.d is None] == [0]


def test_upsert_starts_from_the_current_snapshot(spark, sf0001, scratch):
    source = f"{scratch}/in"
    clients = spark.read.parquet(f"{sf0001}/client_data.parquet")
    os.makedirs(source)
    os.symlink(f"{sf0001}/contract_updates.parquet", f"{source}/contract_updates.parquet")
    half = clients.where(F.crc32("id") % 2 == 0)
    half.write.parquet(f"{source}/client_data.parquet")
    first = {r.id for r in contracts.client_snapshot_upsert(spark, source).collect()}
    clients.where(F.crc32("id") % 2 == 1).write.mode("append").parquet(f"{source}/client_data.parquet")
    second = contracts.client_snapshot_upsert(spark, source).collect()
    assert first < {r.id for r in second}
    assert sorted(map(str, contracts.client_snapshot_upsert(spark, source).collect())) == sorted(map(str, second))


def test_scoring_never_trains(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(modelling, "ChurnModel", None)
    os.symlink(sf0001, f"{scratch}/other")
    with pytest.raises(ValueError, match="no churn model"):
        modelling.churn_scoring(spark, f"{scratch}/other")


def test_far_lambda_is_found(spark):
    # Values just above 100 whose logarithms of (1 + x) to the power of 40 are even.
    rows = [((100 ** 40 * (1 + i)) ** (1 / 40) - 1,) for i in range(1, 200)]
    lam, _, n = fit_yeo_johnson(spark.createDataFrame(rows, "x double"), ["x"])["x"]
    assert n == 199 and lam > 20
