"""Contract periods and notices after price changes, on made-up customers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens.operators import history
from churnlens.plans import contracts
from churnlens.sources.tables import UPDATES_SCHEMA

T = dt.datetime


def updates(spark, rows):
    return spark.createDataFrame([(k, i, f, v, at, at) for k, (i, f, v, at) in enumerate(rows)], UPDATES_SCHEMA)


def test_periods_merge_equal_neighbours_and_follow_time(spark):
    customers = spark.createDataFrame(
        [("a", None, None, None, "web", 1, 0)], "id string, date_end date, date_renewal date, date_modif_prod date, channel_sales string, has_gas int, churn int"
    )
    day = T(2015, 5, 1)
    feed = [
        ("a", "channel_sales", "web", T(2015, 1, 1)),  # as it was
        ("a", "channel_sales", "shop", day.replace(hour=9)),
        ("a", "channel_sales", "phone", day.replace(hour=9)),  # same instant, later key
        ("a", "channel_sales", "phone", day.replace(hour=10)),
        ("a", "channel_sales", None, day.replace(hour=8)),
        ("a", "channel_sales", "web", T(2015, 7, 1)),
        ("a", "date_end", "31/12/2015", T(2015, 2, 1)),  # does not parse: still NULL
        ("a", "date_end", "2015-3-7", T(2015, 3, 1)),
        ("b", "channel_sales", "web", T(2015, 1, 1)),  # no customer
        ("a", "pow_max", "1", T(2015, 1, 1)),  # no field of the contract
    ]
    rows = updates(spark, feed)
    got = history.contract_periods(history.contract_states(customers, rows.unionByName(rows))).orderBy("field", "period").collect()
    channel = [(r["period"], r["value"], r["valid_from"], r["valid_to"]) for r in got if r["field"] == "channel_sales"]
    eight, nine, july = day.replace(hour=8), day.replace(hour=9), T(2015, 7, 1)
    assert channel == [(1, "web", None, eight), (2, None, eight, nine), (3, "phone", nine, july), (4, "web", july, None)]
    assert [(r["value"], r["valid_from"]) for r in got if r["field"] == "date_end"] == [(None, None), ("2015-03-07", T(2015, 3, 1))]
    assert [r["value"] for r in got if r["field"] in ("churn", "has_gas")] == ["0", "1"]
    assert {r["id"] for r in got} == {"a"} and len({r["field"] for r in got}) == 6


def test_last_period_is_the_current_contract(spark, sf0001):
    last = contracts.contract_history(spark, sf0001).where("valid_to IS NULL")
    now = contracts.client_snapshot_upsert(spark, sf0001)
    fields = history.UPDATE_FIELDS
    wide = now.select("id", *[F.col(f).cast("string").alias(f) for f in fields]).unpivot(["id"], fields, "field", "now")
    both = last.join(wide, ["id", "field"], "full")
    assert both.count() == now.count() * len(fields)
    assert both.where("NOT value <=> now").count() == 0


def test_notices_count_once_within_three_months(spark):
    day = dt.date
    monthly = spark.createDataFrame(
        [("a", day(2015, 1, 1), 1.0), ("a", day(2015, 3, 1), 2.0), ("a", day(2015, 4, 1), None), ("a", day(2015, 5, 1), 2.0), ("a", day(2015, 12, 1), 1.0),
         ("b", day(2015, 3, 1), 1.0), ("b", day(2015, 5, 1), 1.0), ("c", day(2015, 3, 1), 1.0)],
        "id string, price_date date, price_off_peak_var double",
    )
    feed = [("a", "churn", "1", T(2015, 5, 31, 23, 59)), ("a", "churn", "1", T(2015, 5, 2)), ("a", "churn", "0", T(2015, 12, 2)), ("b", "churn", "1", T(2015, 8, 1))]
    got = {(r["price_date"].month, r["direction"]): (r["customers"], r["noticed"], r["notice_rate"]) for r in history.notice_after_price_change(monthly, updates(spark, feed)).collect()}
    assert got == {(3, "rise"): (1, 1, 1.0), (5, "same"): (2, 1, pytest.approx(0.5)), (12, "fall"): (1, 0, 0.0)}
