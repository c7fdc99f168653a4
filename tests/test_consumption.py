"""Consumption dashboard against its expected-result SQL and hand-checked rows."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from shoplens.functions import Period
from shoplens.operators import consumption as ops
from shoplens.plans import consumption as plan
from tests.compare import assert_same_rows

CASES = [
    (plan.consumption_report, plan.MONTHLY_CONSUMPTION_SQL),
    (plan.monthly_revenue, plan.MONTHLY_REVENUE_SQL),
    (plan.monthly_orders, plan.MONTHLY_ORDERS_SQL),
    (plan.monthly_items_per_order, plan.MONTHLY_ITEMS_PER_ORDER_SQL),
    (plan.monthly_order_value, plan.MONTHLY_ORDER_VALUE_SQL),
    (plan.monthly_revenue_per_customer, plan.MONTHLY_REVENUE_PER_CUSTOMER_SQL),
    (plan.consumption_summary, plan.CONSUMPTION_SUMMARY_SQL),
    (plan.consumption_last_months, plan.CONSUMPTION_LAST_MONTHS_SQL),
    (plan.brand_monthly_revenue, plan.BRAND_MONTHLY_REVENUE_SQL),
    (plan.top_by_spend, plan.TOP_BY_SPEND_SQL),
    (plan.top_by_orders, plan.TOP_BY_ORDERS_SQL),
    (plan.top_by_items_per_order, plan.TOP_BY_ITEMS_PER_ORDER_SQL),
    (plan.top_by_order_value, plan.TOP_BY_ORDER_VALUE_SQL),
    (plan.top_by_spend_last_months, plan.TOP_BY_SPEND_LAST_MONTHS_SQL),
    (plan.utm_source_monthly_revenue, plan.UTM_SOURCE_MONTHLY_REVENUE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables(spark, odd_tables_dir, query, sql):
    assert_same_rows(query(spark, odd_tables_dir), odd_tables_dir, sql)


def _line(spark, rows):
    from shoplens.sources.schemas import ORDER_LINES
    return spark.createDataFrame(rows, ORDER_LINES)


def golden_lines(spark):
    """Eleven hand-made lines of four members (made up for the test)."""
    def row(seq, oid, mid, ts, product, sku, qty, price, total, paid):
        t = datetime.fromisoformat(ts)
        return (seq, product, sku, qty, Decimal(price), Decimal(total), None, oid, None, None, None,
                f"buyer{mid}", None, None, None, "已付款" if paid else "未付款", None, None, None, None,
                None, t, None, None, None, None, mid, t.date())
    rows = [
        row(1, 101, 1, "2020-12-01 10:00", "tea", "D01", 2, 500, 1000, True),
        row(2, 101, 1, "2020-12-01 10:00", "cup", "Z01", 1, 0, 0, True),
        row(3, 102, 1, "2021-02-01 00:00", "tea", "D01", 1, 500, 500, True),
        row(4, 103, 1, "2021-03-14 23:59", "mask", "C01", 3, 400, 1200, True),
        row(5, 103, 1, "2021-03-14 23:59", "shipping", "L99", 20, 10, 200, True),
        row(6, 201, 2, "2021-01-10 09:30", "tea", "D01", 1, 500, 500, False),
        row(7, 202, 2, "2021-03-13 09:15", "mask", "C01", 2, 400, 800, True),
        row(8, 301, 3, "2021-03-04 12:00", "tea", "D01", 4, 500, 2000, True),
        row(9, 302, 3, "2021-03-14 12:00", "soap", "L01", 1, 300, 300, True),
        row(10, 303, 3, "2021-03-14 12:30", "soap", "L01", 2, 300, 600, False),
        row(11, 401, 4, "2021-03-15 08:00", "tea", "D01", 1, 500, 500, True),
    ]
    return _line(spark, rows)


def test_golden_monthly(spark):
    lines = golden_lines(spark)
    period = Period(date(2020, 4, 1), date(2021, 3, 15))
    got = {r["month"]: r for r in ops.monthly_consumption(spark, lines, period).collect()}
    assert len(got) == 12
    assert got[date(2020, 12, 1)]["revenue"] == 1000 and got[date(2020, 12, 1)]["orders"] == 1
    march = got[date(2021, 3, 1)]
    assert (march["revenue"], march["orders"]) == (4500, 4)
    assert march["items_per_order"] == Decimal("7.50")
    assert march["order_value"] == Decimal("1125.00")
    assert march["revenue_per_customer"] == Decimal("1500.00")
    assert got[date(2020, 5, 1)]["revenue"] == 0


def test_golden_summary(spark):
    lines = golden_lines(spark)
    period = Period(date(2020, 4, 1), date(2021, 3, 15))
    s = ops.consumption_summary(lines, period).collect()[0]
    assert s["revenue"] == 6000 and s["orders"] == 6
    assert s["items_per_order"] == Decimal("5.50")
    assert s["order_value"] == Decimal("1000.00")
    assert s["revenue_per_customer"] == Decimal("2000.00")
    assert s["revenue_per_customer_month"] == Decimal("1200.00")


def test_golden_rankings(spark):
    lines = golden_lines(spark)
    period = Period(date(2020, 4, 1), date(2021, 3, 15))
    spend = [(r["member_id"], r["spend"]) for r in ops.top_by_spend(lines, period).collect()]
    assert spend == [(1, 2700), (3, 2300), (2, 800)]
    items = [(r["member_id"], r["items_per_order"]) for r in ops.top_by_items_per_order(lines, period).collect()]
    assert items == [(3, Decimal("2.50")), (1, Decimal("2.00")), (2, Decimal("2.00"))]
    value = [(r["member_id"], r["order_value"]) for r in ops.top_by_order_value(lines, period).collect()]
    assert value == [(3, Decimal("1150.00")), (1, Decimal("900.00")), (2, Decimal("800.00"))]
