"""Views of change over time: against SQL on the same tables, and worked examples on made-up rows."""

from __future__ import annotations

import bisect
import random
import re
from datetime import date, datetime, timedelta

import pytest

from shoplens.functions import Period
from shoplens.operators import attribution, customer_days, hours, search_index
from shoplens.operators.loading import lines_in_order
from shoplens.operators.search import OrderCriteria, search_orders
from shoplens.plans import listings, profile
from shoplens.plans.common import store_lines
from shoplens.sources.tables import read_table
from tests.compare import rows_of_spark


def lines_of(spark, rows):
    """Made-up paid lines from (member, order, day of June 2024)."""
    made = [(i, o, m, datetime(2024, 6, d, 12), "已付款", 100, "x") for i, (m, o, d) in enumerate(rows)]
    return spark.createDataFrame(made, "line_seq long, order_id long, member_id long, purchase_ts timestamp_ntz, payment_status string, unit_price int, buyer_name string")


def test_days_added_one_by_one(spark, scratch_dir):
    """Ids far apart fall into different bitmaps; member 1 buys on three days, 40000 on the last two."""
    rows = [(1, 1, 3), (2, 2, 3), (1, 3, 5), (40000, 4, 5), (40000, 5, 6), (1, 6, 6), (1, 7, 6), (None, 8, 6), (7, 9, 6)]
    lines, path = lines_of(spark, rows), f"{scratch_dir}/days"
    customer_days.write_days(lines, path, date(2024, 6, 3))
    for day in (4, 5, 5, 6):
        customer_days.add_day(lines, path, date(2024, 6, day))
    found, whole = (sorted(rows_of_spark(t.select("purchase_day", "previous_day", "customers")), key=str) for t in (spark.read.parquet(f"{path}/returns"), customer_days.returns(lines)))
    assert found == whole
    buyers = spark.read.parquet(f"{path}/buyers")
    for row in customer_days.customers_any_period(spark, spark.read.parquet(f"{path}/returns"), Period.days("2024-06-04", "2024-06-07")).collect():
        within = {m for m, _, d in rows if m and row.first_day.day <= d <= row.last_day.day}
        assert row.customers == len(within) == customer_days.customers_between(buyers, Period.days(row.first_day, row.last_day)).first()[0]


def test_one_unusual_hour(spark):
    """One order every Monday at noon for 13 weeks, but 5 of them in the last."""
    monday = datetime(2024, 6, 24, 12)
    rows = [(i, monday - timedelta(weeks=min(i, 12)), 10.0) for i in range(1, 13)] + [(100 + i, monday, 10.0) for i in range(5)]
    lines = spark.createDataFrame(rows, "order_id long, purchase_ts timestamp_ntz, line_total double")
    members = spark.createDataFrame([], "join_ts timestamp_ntz")
    found = hours.unusual_hours(spark, lines, members, Period.days("2024-06-24", "2024-06-30")).collect()
    assert {tuple(r) for r in found} == {("revenue", monday, 50.0, 10.0, 10.0, 40.0), ("orders", monday, 5.0, 1.0, 1.0, 4.0)}


@pytest.mark.parametrize("criteria", [listings.ORDER_SEARCH, OrderCriteria(order_id=listings.ORDER_FRAGMENT), OrderCriteria(product="面膜", order_id="00"),
                                      OrderCriteria(product="%"), OrderCriteria(product="none such")])
def test_search_through_the_index(spark, tables_dir, scratch_dir, monkeypatch, criteria):
    monkeypatch.setattr(search_index, "BLOCK_LINES", 3000)
    monkeypatch.setattr(search_index, "LIST_LINES", 500)
    lines = store_lines(spark, tables_dir)
    middle = lines.approxQuantile("line_seq", [0.5], 0)[0]
    for load, part in ((0, f"line_seq <= {middle}"), (1, f"line_seq > {middle}"), (1, f"line_seq > {middle}")):
        search_index.write_index(lines.where(part), scratch_dir, load)
    through = search_orders(search_index.indexed_lines(spark, scratch_dir, criteria), criteria, ("line_seq", "order_id", "product"))
    assert sorted(rows_of_spark(through)) == sorted(rows_of_spark(search_orders(lines, criteria, ("line_seq", "order_id", "product"))))


def test_lines_in_load_order_without_repeats(spark, odd_tables_dir):
    raw = read_table(spark, odd_tables_dir, "shop_order_lines")
    ordered = lines_in_order(raw)
    assert sorted(rows_of_spark(ordered), key=repr) == sorted(rows_of_spark(store_lines(spark, odd_tables_dir)), key=repr)
    parts = sorted((min(p), max(p)) for p in ordered.select("line_seq").rdd.mapPartitions(lambda rows: [[r[0] for r in rows]]).collect() if p)
    assert all(before[1] < after[0] for before, after in zip(parts, parts[1:]))
    plan = str(ordered._jdf.queryExecution().optimizedPlan())
    assert plan.count("RepartitionByExpression") == plan.count("Relation [") == 1


def test_search_reads_only_blocks_that_can_match(spark, tables_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(search_index, "BLOCK_LINES", 1000)
    search_index.write_index(store_lines(spark, tables_dir), scratch_dir)
    one = spark.read.parquet(f"{scratch_dir}/lines").first().order_id
    scanned = search_index.indexed_lines(spark, scratch_dir, OrderCriteria(order_id=str(one)))
    files = scanned._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*block", files)


def test_credit_without_any_sale():
    assert attribution.removal_effects([(None, "a", False, 2), ("a", None, False, 2)]) == {"a": None} and attribution.removal_effects([]) == {}
