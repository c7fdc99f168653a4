"""Order grain, new-versus-returning, repurchase and RFM views."""

from __future__ import annotations

import bisect
from datetime import date

import pytest
from shoplens.plans import customers, rfm
from tests.compare import assert_same_rows

CASES = [
    (customers.order_totals, customers.ORDER_TOTALS_SQL),
    (customers.repeat_buyers, customers.REPEAT_BUYERS_SQL),
    (customers.repeat_buyer_orders, customers.REPEAT_BUYER_ORDERS_SQL),
    (customers.returning_orders, customers.RETURNING_ORDERS_SQL),
    (customers.new_customer_orders, customers.NEW_CUSTOMER_ORDERS_SQL),
    (customers.new_returning_counts, customers.NEW_RETURNING_COUNTS_SQL),
    (customers.return_rate, customers.RETURN_RATE_SQL),
    (customers.new_vs_returning, customers.NEW_VS_RETURNING_SQL),
    (customers.new_returning_monthly_revenue, customers.NEW_RETURNING_MONTHLY_REVENUE_SQL),
    (customers.new_returning_monthly_orders, customers.NEW_RETURNING_MONTHLY_ORDERS_SQL),
    (customers.new_returning_share, customers.NEW_RETURNING_SHARE_SQL),
    (customers.purchase_gaps, customers.PURCHASE_GAPS_SQL),
    (customers.repurchase_histogram, customers.REPURCHASE_HISTOGRAM_SQL),
    (customers.repurchase_cycles, customers.REPURCHASE_CYCLES_SQL),
    (customers.repurchase_analysis, customers.REPURCHASE_ANALYSIS_SQL),
    (rfm.rfm_base, rfm.RFM_BASE_SQL),
    (rfm.rfm_quartiles, rfm.RFM_QUARTILES_SQL),
    (rfm.rfm_scores, rfm.RFM_SCORES_SQL),
    (rfm.rfm_analysis, rfm.RFM_ANALYSIS_SQL),
    (rfm.rfm_segments, rfm.RFM_SEGMENTS_SQL),
    (rfm.rfm_segment_members, rfm.RFM_SEGMENT_MEMBERS_SQL),
    (rfm.rfm_compare, rfm.RFM_COMPARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables(spark, odd_tables_dir, query, sql):
    assert_same_rows(query(spark, odd_tables_dir), odd_tables_dir, sql)


def test_new_plus_returning_is_total(spark, tables_dir):
    c = customers.new_returning_counts(spark, tables_dir).collect()[0]
    assert c["new_customers"] + c["returning_customers"] == c["total_customers"]


def test_rfm_cells_sum_to_members(spark, tables_dir):
    n = rfm.rfm_base(spark, tables_dir).count()
    assert sum(r["customers"] for r in rfm.rfm_segments(spark, tables_dir).collect()) == n


def test_approx_quartiles_within_rank_error(spark, tables_dir):
    base = rfm.rfm_base(spark, tables_dir).collect()
    n = len(base)
    exact = {r["dimension"]: r for r in rfm.rfm_quartiles(spark, tables_dir).collect()}
    columns = {"recency": "recency_days", "frequency": "frequency", "monetary": "monetary"}
    for r in rfm.rfm_quartiles_approx(spark, tables_dir).collect():
        values = sorted(float(b[columns[r["dimension"]]]) for b in base)
        assert r["min"] == exact[r["dimension"]]["min"] and r["max"] == exact[r["dimension"]]["max"]
        for q, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
            v = r[q]
            assert v in values
            lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n
