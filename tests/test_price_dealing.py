"""Price rows are shuffled once for all features of a customer, and the merged table is built once for its profile."""

import pytest

from churnlens.operators import prices as px
from churnlens.operators.ingest import clean_prices, clean_prices_by_customer
from churnlens.plans.featuring import build_feature_table
from churnlens.sources.tables import read_price


def test_feature_table_shuffles_price_rows_by_customer_only(spark, sf0001):
    plan = build_feature_table(spark, sf0001, "2016-01-01")._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(id" in line]
    assert any(px.DEALT_BY in line for line in dealt)
    assert not [line for line in dealt if "price_date" in line.split("), ")[0]]


@pytest.mark.parametrize("many", [0, 12, 10**9])
def test_dealing_by_customer_keeps_rows_and_features(spark, odd, many):
    raw = read_price(spark, odd)
    plain, dealt = clean_prices(raw), clean_prices_by_customer(raw, many)
    rows = dealt.drop(px.DEALT_BY)
    assert plain.count() == rows.count()
    assert plain.exceptAll(rows).count() == 0
    for features in (px.price_features, px.customer_price_changes):
        want, got = ({r["id"]: r[1:] for r in features(p).collect()} for p in (plain, dealt))
        assert want.keys() == got.keys()
        for key, row in want.items():
            assert [v is None for v in got[key]] == [v is None for v in row]
            assert [v for v in got[key] if v is not None] == pytest.approx([v for v in row if v is not None], rel=1e-9, abs=1e-9)
