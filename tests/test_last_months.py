"""Views over the dashboard's shorter periods, and searches without dates."""

from __future__ import annotations

from shoplens.operators.search import OrderCriteria, search_orders
from shoplens.plans import consumption, listings, profile
from shoplens.plans.common import store_lines


def test_rankings(spark, tables_dir):
    rows = consumption.rankings_last_months(spark, tables_dir).collect()
    spend = [(r["rank"], r["member_id"], r["value"]) for r in rows if r["months"] == 6 and r["ranking"] == "spend"]
    want = [(r["rank"], r["member_id"], r["spend"]) for r in consumption.top_by_spend_last_months(spark, tables_dir).collect()]
    assert sorted(spend) == sorted(want)
    assert {(r["months"], r["ranking"]) for r in rows} == {(m, n) for m in (3, 6) for n in ("spend", "orders", "items_per_order", "order_value")}


def test_profile(spark, tables_dir):
    counts = {(r["months"], r["view"], r["bucket"]): r["customers"] for r in profile.customer_profile_last_months(spark, tables_dir).collect()}
    year = {(r["view"], r["bucket"]): r["customers"] for r in profile.customer_profile(spark, tables_dir).collect()}
    assert len(counts) == 92 and len(year) == 46
    assert all(counts[3, *key] <= counts[6, *key] <= n for key, n in year.items())


def test_lookup_needs_no_dates(spark, tables_dir):
    lines = store_lines(spark, tables_dir)
    found = [(r["position"], r["line_seq"]) for r in listings.order_lookup(spark, tables_dir).collect()]
    want = [r for r in lines.select("line_seq", "order_id", "purchase_ts").collect() if "1005" in str(r["order_id"])]
    want.sort(key=lambda r: (r["purchase_ts"], r["line_seq"]), reverse=True)
    assert sorted(found) == [(i + 1, r["line_seq"]) for i, r in enumerate(want)]
    assert search_orders(lines, OrderCriteria(), ("line_seq", "purchase_ts")).count() == lines.count()
