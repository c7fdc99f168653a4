"""Laws the views must keep, whatever the partitioning of their input."""

from __future__ import annotations

from datetime import date

from shoplens.functions import twelve_calendar_months
from shoplens.operators import consumption as cons
from shoplens.operators import loading
from shoplens.operators import rfm
from shoplens.plans.common import store_lines
from shoplens.sources.tables import read_table
from tests.compare import rows_of_spark

TODAY = date(2024, 7, 1)


def test_monthly_sums_to_headline(spark, tables_dir):
    lines = store_lines(spark, tables_dir)
    period = twelve_calendar_months(TODAY)
    monthly = cons.monthly_consumption(spark, lines, period).collect()
    summary = cons.consumption_summary(lines, period).collect()[0]
    assert sum(r["revenue"] for r in monthly) == summary["revenue"]
    assert sum(r["orders"] for r in monthly) >= summary["orders"]


def test_dedup_is_idempotent(spark, odd_tables_dir):
    raw = read_table(spark, odd_tables_dir, "shop_order_lines")
    once = loading.dedup_order_lines(raw)
    twice = loading.dedup_order_lines(once)
    assert sorted(rows_of_spark(once), key=str) == sorted(rows_of_spark(twice), key=str)
    members = read_table(spark, odd_tables_dir, "shop_members")
    m1 = loading.dedup_members(members)
    assert m1.count() == loading.dedup_members(m1).count() == members.select("member_id").distinct().count()


def test_load_keeps_every_row_somewhere(spark, odd_tables_dir):
    raw = read_table(spark, odd_tables_dir, "shop_order_lines")
    lines, quarantine = loading.load_order_lines(raw)
    first = loading.first_loaded(raw)
    assert lines.count() + quarantine.count() == first.count()
    assert lines.select("line_seq").intersect(quarantine.select("line_seq")).count() == 0


def test_results_do_not_depend_on_the_session_time_zone(spark, tables_dir):
    from shoplens.operators import overview as ov
    from shoplens.plans.common import store_members
    from shoplens.streaming.hourly import first_arrivals

    def views():
        lines, members = store_lines(spark, tables_dir), store_members(spark, tables_dir)
        raw = read_table(spark, tables_dir, "shop_order_lines")
        return (sorted(rows_of_spark(ov.daily_overview(spark, lines, members, TODAY)), key=str),
                sorted(rows_of_spark(cons.monthly_consumption(spark, lines, twelve_calendar_months(TODAY))), key=str),
                sorted(rows_of_spark(first_arrivals(raw).select("hour_start")), key=str))

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        base = views()
        for zone in ("America/New_York", "Asia/Taipei"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert views() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
