"""Daily overview and customer profile against expected-result SQL and laws."""

from __future__ import annotations

from decimal import Decimal

import pytest

from shoplens.plans import overview, profile
from tests.compare import assert_same_rows

CASES = [
    (overview.hourly_revenue, overview.HOURLY_REVENUE_SQL),
    (overview.hourly_orders, overview.HOURLY_ORDERS_SQL),
    (overview.hourly_order_value, overview.HOURLY_ORDER_VALUE_SQL),
    (overview.hourly_signups, overview.HOURLY_SIGNUPS_SQL),
    (overview.signups_by_channel, overview.SIGNUPS_BY_CHANNEL_SQL),
    (profile.monthly_customers, profile.MONTHLY_CUSTOMERS_SQL),
    (profile.customers_by_county, profile.CUSTOMERS_BY_COUNTY_SQL),
    (profile.customers_by_age, profile.CUSTOMERS_BY_AGE_SQL),
    (profile.customers_by_sex, profile.CUSTOMERS_BY_SEX_SQL),
    (profile.purchasing_members, profile.PURCHASING_MEMBERS_SQL),
    (profile.customer_profile, profile.CUSTOMER_PROFILE_SQL),
    (overview.daily_overview, overview.DAILY_OVERVIEW_SQL),
    (overview.hourly_comparison, overview.HOURLY_COMPARISON_SQL),
    (overview.series_peaks, overview.SERIES_PEAKS_SQL),
    (overview.day_over_day, overview.DAY_OVER_DAY_SQL),
    (overview.formatted_headlines, overview.FORMATTED_HEADLINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, tables_dir, query, sql):
    assert_same_rows(query(spark, tables_dir), tables_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables(spark, odd_tables_dir, query, sql):
    assert_same_rows(query(spark, odd_tables_dir), odd_tables_dir, sql)


def test_daily_overview_consistent(spark, tables_dir):
    rows = overview.daily_overview(spark, tables_dir).collect()
    assert len(rows) == 48
    dod = {r["metric"]: r for r in overview.day_over_day(spark, tables_dir).collect()}
    assert set(dod) == {"revenue", "orders", "order_value", "signups"}
    last = [r for r in rows if r["day"].day == 30]
    assert sum(r["revenue"] for r in last) == dod["revenue"]["yesterday"]
    assert sum(r["signups"] for r in last) == dod["signups"]["yesterday"]
    peaks = overview.series_peaks(spark, tables_dir).collect()[0]
    assert peaks["peak_revenue"] == max(r["revenue"] for r in rows)
    assert peaks["peak_order_value"] == max(r["order_value"] for r in rows)
    comparison = overview.hourly_comparison(spark, tables_dir).collect()
    assert len(comparison) == 24
    for r in comparison:
        assert r["revenue_mid"] == (r["revenue_before"] + r["revenue_yesterday"]) / 2
        assert r["orders_mid"] == Decimal(r["orders_before"] + r["orders_yesterday"]) / 2


def test_day_over_day_change(spark, tables_dir):
    dod = {r["metric"]: r for r in overview.day_over_day(spark, tables_dir).collect()}
    r = dod["revenue"]
    if r["day_before"]:
        expected = ((r["yesterday"] - r["day_before"]) / r["day_before"] * 100).quantize(Decimal("0.01"))
        assert abs(r["change_pct"] - expected) <= Decimal("0.01")
    heads = {h["metric"]: h for h in overview.formatted_headlines(spark, tables_dir).collect()}
    assert heads["revenue"]["yesterday_text"] == f"${r['yesterday']:.2f}"
    assert heads["orders"]["yesterday_text"] == str(int(dod["orders"]["yesterday"]))
    ch = dod["orders"]["change_pct"]
    if ch is not None:
        assert heads["orders"]["change_text"] == (f"+{ch:.2f}%" if ch > 0 else f"{ch:.2f}%")


def test_customer_profile_shape(spark, tables_dir):
    rows = profile.customer_profile(spark, tables_dir).collect()
    assert len(rows) == 46
    views = {}
    for r in rows:
        views.setdefault(r["view"], []).append(r)
    assert {k: len(v) for k, v in views.items()} == {"month": 12, "county": 22, "age": 10, "sex": 2}
    assert [r["display_order"] for r in sorted(views["month"], key=lambda r: r["bucket"])] == list(range(1, 13))
