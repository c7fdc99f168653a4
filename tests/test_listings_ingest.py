"""Searches, reports, loading, maintenance and extraction from saved pages."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from shoplens.functions import Period
from shoplens.operators import search as srch


def test_search_rejects_bad_input():
    with pytest.raises(ValueError):
        Period.days(date(2024, 6, 30), date(2024, 6, 1))
    with pytest.raises(ValueError):
        srch.OrderCriteria(period=Period.days(date(2024, 6, 1), date(2024, 6, 30)),
                           payment_status="unknown").predicate()


def test_wildcards_are_literal(spark):
    from shoplens.sources.schemas import ORDER_LINES
    t = datetime(2024, 6, 2, 10, 0)
    # made-up lines for the test
    rows = [(1, "100% cotton", "D1", 1, Decimal(1), Decimal(1), None, 1, None, None, None, None, None, None,
             None, "已付款", None, None, None, None, None, t, None, None, None, None, 1, t.date()),
            (2, "cotton_x", "D1", 1, Decimal(1), Decimal(1), None, 2, None, None, None, None, None, None,
             None, "已付款", None, None, None, None, None, t, None, None, None, None, 1, t.date())]
    lines = spark.createDataFrame(rows, ORDER_LINES)
    crit = srch.OrderCriteria(period=Period.days(date(2024, 6, 1), date(2024, 6, 30)), product="0%")
    assert [r["line_seq"] for r in srch.search_orders(lines, crit).collect()] == [1]
    crit = srch.OrderCriteria(period=Period.days(date(2024, 6, 1), date(2024, 6, 30)), product="N_X")
    assert [r["line_seq"] for r in srch.search_orders(lines, crit).collect()] == [2]


def _latest_by_url(rows):
    best = {}
    for r in rows:
        key = r["url"]
        if key not in best or (r["fetched_at"], r["page_id"]) > (best[key]["fetched_at"], best[key]["page_id"]):
            best[key] = r
    return best
