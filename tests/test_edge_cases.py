"""Hand-worked rows: expected values are worked out from the formulas, not from another engine."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlens.functions.dates import is_unpadded_date, parse_date
from churnlens.operators import features as feat
from churnlens.operators import preprocess as pre
from churnlens.operators import prices as px
from churnlens.operators import stats
from churnlens.sources.tables import PRICE_SCHEMA

D = dt.date


def price_rows(spark):
    # On every row the peak variable price is 0.1 and the other three prices are 0.
    rows = [
        ("a", D(2015, 1, 1), 0.10, 40.0),
        ("a", D(2015, 6, 1), 0.20, 42.0),
        ("a", D(2015, 10, 1), 0.30, 44.0),
        ("a", D(2015, 12, 1), 0.40, 46.0),
        ("b", D(2015, 1, 1), None, 10.0),
        ("b", D(2015, 2, 1), 0.50, 20.0),
        ("b", D(2015, 11, 1), 0.75, None),
        ("c", D(2015, 10, 1), 0.20, 30.0),
        ("d", D(2015, 12, 1), 0.10, 5.0),
        ("z", D(2015, 12, 1), 0.10, 5.0),
    ]
    return spark.createDataFrame(
        [(i, d, v, 0.1, 0.0, f, 0.0, 0.0) for i, d, v, f in rows],
        "id string, price_date date, price_off_peak_var double, price_peak_var double, price_mid_peak_var double, "
        "price_off_peak_fix double, price_peak_fix double, price_mid_peak_fix double",
    )


def test_price_window_means_and_std(spark):
    means = {r["id"]: r for r in px.price_window_means(price_rows(spark)).collect()}
    std = {r["id"]: r for r in px.price_mean_std(price_rows(spark)).collect()}
    assert set(means) == {"a", "b", "d", "z"}
    assert means["a"]["mean_year_price_offpeak_fix"] == pytest.approx(43)
    assert means["a"]["mean_6m_price_offpeak_fix"] == pytest.approx(45)
    assert means["a"]["mean_3m_price_offpeak_fix"] == pytest.approx(46)
    assert means["b"]["mean_year_price_offpeak_fix"] == pytest.approx(15)
    assert means["b"]["mean_6m_price_offpeak_fix"] is None
    assert means["d"]["mean_3m_price_offpeak_fix"] == pytest.approx(5)
    assert std["a"]["price_off_peak_fix_std"] == pytest.approx(2.581989, abs=1e-6)
    assert std["b"]["price_off_peak_fix_std"] == pytest.approx(7.071068, abs=1e-6)
    assert std["d"]["price_off_peak_fix_std"] is None
    assert means["a"]["mean_year_price_p1"] == pytest.approx(0.25 + 43)


def test_offpeak_deltas(spark):
    delta = {r["id"]: r for r in px.customer_price_changes(price_rows(spark)).collect()}
    assert delta["a"]["offpeak_diff_dec_january_energy"] == pytest.approx(0.30)
    assert delta["a"]["offpeak_diff_dec_january_power"] == pytest.approx(6)
    assert delta["b"]["offpeak_diff_dec_january_energy"] == pytest.approx(0.25)
    assert delta["b"]["offpeak_diff_dec_january_power"] == pytest.approx(10)
    assert delta["c"]["offpeak_diff_dec_january_energy"] == 0
    assert delta["d"]["offpeak_diff_dec_january_power"] == 0
    assert delta["a"]["max_price_change_offpeak"] == pytest.approx(46)
    assert delta["b"]["max_price_change_offpeak"] == pytest.approx(20)


def test_consumption_and_tenure_features(spark):
    rows = [
        ("a", 1200, 1080.0, 150, D(2012, 1, 1), D(2016, 1, 1)),
        ("b", 0, 0.0, 0, D(2015, 1, 1), None),
        ("c", 0, 10.0, 5, D(2015, 3, 1), D(2015, 3, 1)),
        ("d", 0, 0.0, -5, D(2015, 3, 2), D(2015, 3, 1)),
        ("e", -120, 500.0, 0, None, D(2016, 1, 1)),
    ]
    df = spark.createDataFrame(
        rows, "id string, cons_12m bigint, forecast_cons_12m double, cons_last_month bigint, date_activ date, date_end date"
    )
    out = feat.with_consumption_features(df).withColumn("tenure", feat.tenure_column(D(2016, 1, 1)))
    got = {r["id"]: r for r in out.collect()}
    expected = {
        "a": (-120, 1, 100, 50, 50, 1461),
        "b": (0, 0, 0, 0, 0, 365),
        "c": (10, 0, 0, 5, 0, 0),
        "d": (0, 0, 0, -5, 0, -1),
        "e": (620, 1, -10, 10, -100, None),
    }
    for k, (growth, flag, avg, change, pct, tenure) in expected.items():
        r = got[k]
        assert r["consumption_growth_12m"] == pytest.approx(growth)
        assert r["consistency_flag"] == flag
        assert r["average_monthly_consumption_12m"] == pytest.approx(avg)
        assert r["change_in_monthlyconsumption"] == pytest.approx(change)
        assert r["percentage_change_monthlyconsumption"] == pytest.approx(pct)
        assert r["tenure"] == tenure


def test_strict_dates(spark):
    # Made-up date texts covering each rule.
    texts = ["2015-03-07", "2015-3-7", "2015-02-30", "31/12/2015", "2015-03-07 ", "", None, "2016-02-29"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(parse_date("t").alias("d"), is_unpadded_date("t").alias("u")).collect()
    assert [r["d"] for r in got] == [D(2015, 3, 7), D(2015, 3, 7), None, None, None, None, None, D(2016, 2, 29)]
    assert [r["u"] for r in got][:2] == [False, True]


def long_of(spark, values):
    return spark.createDataFrame([("x", float(v)) for v in values], "column string, value double")


def test_exact_quartiles(spark):
    q = stats.exact_quantiles(long_of(spark, [1, 2, 3, 10]), ["column"], {"p25": 0.25, "p50": 0.5, "p75": 0.75}).first()
    assert (q["p25"], q["p50"], q["p75"]) == (pytest.approx(1.75), pytest.approx(2.5), pytest.approx(4.75))


def test_skewness_guards(spark):
    df = spark.createDataFrame([(1.0, 1.0, 1.0), (2.0, 1.0, 2.0), (3.0, 1.0, None), (10.0, None, None)], "a double, b double, c double")
    got = {r["column"]: r["skewness"] for r in stats.column_skewness(df).collect()}
    assert got["a"] == pytest.approx(1.763633, abs=1e-6)
    assert got["b"] == 0
    assert got["c"] is None


def test_pairwise_pearson_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (4.0, 4.0, 5.0), (9.0, None, 5.0), (None, 7.0, 5.0)], "x double, y double, k double")
    got = {(r["col_a"], r["col_b"]): r for r in stats.correlation_matrix(df).collect()}
    assert got[("x", "y")]["r"] == pytest.approx(0.928571, abs=1e-6)
    assert got[("y", "x")]["r"] == pytest.approx(0.928571, abs=1e-6)
    assert got[("x", "y")]["n"] == 3
    assert got[("x", "k")]["r"] is None
    assert stats.correlated_pairs(df, ["x", "y", "k"], 0.9).count() == 1


def test_category_codes_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("Z",)], "channel_sales string")
    codes = {r["value"]: r["code"] for r in pre.category_codes(df, ["channel_sales"]).collect()}
    assert codes == {"Z": 0, "a": 1, "b": 2}


@pytest.mark.parametrize("x,lam,expected", [(3, 0.5, 2.0), (3, 0.0, 1.386294), (-3, 2.0, -1.386294), (-3, 1.0, -3.0)])
def test_yeo_johnson_values(spark, x, lam, expected):
    got = spark.range(1).select(pre.yeo_johnson(F.lit(float(x)), lam).alias("v")).first()["v"]
    assert got == pytest.approx(expected, abs=1e-6)
    assert pre.yeo_johnson_numpy(np.array([x]), lam)[0] == pytest.approx(expected, abs=1e-6)


def test_declared_price_schema_has_eight_columns():
    assert len(PRICE_SCHEMA.fields) == 8 and not math.isnan(0.0)


def test_bins_and_density_on_hand_worked_customers(spark):
    from churnlens.operators import distributions as dist

    # Made-up customers: churned ones all share cons_12m 10, the single retained one has 30; id "a"
    # is repeated and counts once.
    rows = [("a", 10, 5.0, 1), ("a", 10, 5.0, 1), ("b", 10, 5.0, 1), ("c", 10, 5.0, 1), ("d", 30, 5.0, 0), ("e", None, 5.0, 0)]
    client = spark.createDataFrame(rows, "id string, cons_12m bigint, forecast_cons_12m double, churn int")
    cells = {(r["churn"], r["x_bin"], r["y_bin"]): r["customers"] for r in dist.scatter_by_label(client, bins=4).collect()}
    # cons_12m spans [10, 30]: 10 falls in bin 1, the maximum in the last bin; forecast is constant, so bin 1.
    assert cells == {(1, 1, 1): 3, (0, 4, 1): 1}
    dens = dist.density_by_label(client, points=3).collect()
    got = {(r["churn"], r["point"]): (r["x"], r["density"]) for r in dens}
    assert sorted(got) == [(c, p) for c in (0, 1) for p in (1, 2, 3)]
    assert [got[(1, p)][0] for p in (1, 2, 3)] == [10.0, 20.0, 30.0]
    # One retained customer: no sample deviation. Churned ones are all equal: zero bandwidth.
    assert all(d is None for _, d in got.values())
