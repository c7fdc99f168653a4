"""Incremental jobs: nightly window refresh, member ingestion and hourly sales."""

from __future__ import annotations

import os
from datetime import date

import pytest

from shoplens.plans import streams
from shoplens.sources.tables import read_table, table_files
from shoplens.streaming import hourly, members, refresh
from tests.compare import assert_same_rows, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_refresh_matches_reference(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(streams.refresh_order_window(spark, tables), tables, streams.REFRESH_ORDER_WINDOW_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hourly_matches_reference(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(streams.streaming_hourly_sales(spark, tables), tables, streams.STREAMING_HOURLY_SALES_SQL)


def test_streams_restart_without_double_counting(spark, tables_dir, scratch_dir):
    state, cp = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "cp")
    hourly.start_hourly_sales(spark, table_files(tables_dir, "shop_order_lines"), state, cp).awaitTermination()
    first = sorted(rows_of_spark(hourly.read_hours(spark, state)))
    hourly.start_hourly_sales(spark, table_files(tables_dir, "shop_order_lines"), state, cp).awaitTermination()
    assert sorted(rows_of_spark(hourly.read_hours(spark, state))) == first
    # replaying the same batch id (as after a failure before commit) changes nothing
    hourly.apply_lines_batch(spark, read_table(spark, tables_dir, "shop_order_lines"), 0, state)
    assert sorted(rows_of_spark(hourly.read_hours(spark, state))) == first


def test_member_ingest_restart_appends_nothing_twice(spark, tables_dir, scratch_dir):
    table, cp = os.path.join(scratch_dir, "members"), os.path.join(scratch_dir, "cp")
    members.start_member_ingest(spark, table_files(tables_dir, "backoffice_pages"), table, cp).awaitTermination()
    n = spark.read.parquet(table).count()
    assert n > 0, "a first run with no stored members takes all candidates"
    members.start_member_ingest(spark, table_files(tables_dir, "backoffice_pages"), table, cp).awaitTermination()
    members.append_new_members(spark, read_table(spark, tables_dir, "backoffice_pages"), table)
    assert spark.read.parquet(table).count() == n


def test_each_day_belongs_to_the_latest_night_that_covers_it():
    owner = refresh.winning_nights([date(2024, 6, 28), date(2024, 6, 30), date(2024, 6, 24)])
    assert owner[date(2024, 6, 5)] == date(2024, 6, 24)
    assert owner[date(2024, 6, 9)] == date(2024, 6, 28)
    assert owner[date(2024, 6, 11)] == date(2024, 6, 30)
    assert min(owner) == date(2024, 6, 5) and max(owner) == date(2024, 6, 30)


@pytest.mark.parametrize("job", [streams.refresh_order_window, streams.ingest_new_members, streams.streaming_hourly_sales])
def test_tables_of_part_files_give_the_same_rows(spark, small_tables_dir, scratch_dir, job):
    for name in ("order_snapshots", "backoffice_pages", "shop_order_lines", "shop_members"):
        read_table(spark, small_tables_dir, name).repartition(3).write.parquet(os.path.join(scratch_dir, f"{name}.parquet"))
    want = sorted(rows_of_spark(job(spark, small_tables_dir)), key=str)
    assert want and sorted(rows_of_spark(job(spark, scratch_dir)), key=str) == want


def test_hourly_sales_over_several_batches(spark, tables_dir, scratch_dir):
    """Repeats arriving in a later batch than their first row are not counted twice."""
    raw = read_table(spark, tables_dir, "shop_order_lines")
    cut = raw.approxQuantile("line_seq", [0.5], 0.0)[0]
    landing = os.path.join(scratch_dir, "landing")
    raw.where(f"line_seq <= {cut}").coalesce(1).write.parquet(os.path.join(landing, "a"))
    raw.where(f"line_seq > {cut}").coalesce(1).write.parquet(os.path.join(landing, "b"))
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    import glob as _glob
    import shutil
    for name in ("a", "b"):
        part = _glob.glob(os.path.join(landing, name, "*.parquet"))[0]
        shutil.copy(part, os.path.join(source, f"{name}.parquet"))
    state, cp = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "cp")
    hourly.start_hourly_sales(spark, source, state, cp, max_files_per_trigger=1).awaitTermination()
    batches = {p.split("batch_id=")[1] for p in _glob.glob(os.path.join(state, "keys", "*", "batch_id=*"))}
    assert batches == {"0", "1"}
    assert_same_rows(hourly.read_hours(spark, state), tables_dir, streams.STREAMING_HOURLY_SALES_SQL)


def test_refresh_night_by_night_with_restart_and_redelivery(spark, tables_dir, scratch_dir):
    """Nights arrive as separate files, the last in pieces; the job restarts halfway; one night is delivered again late."""
    import glob as _glob
    import shutil

    from shoplens.operators.loading import write_order_lines
    from shoplens.plans.common import store_lines

    snaps = read_table(spark, tables_dir, "order_snapshots")
    nights = sorted(r[0] for r in snaps.select("snapshot_date").distinct().collect())
    landing = os.path.join(scratch_dir, "landing")
    for night in nights:
        snaps.where(f"snapshot_date = DATE'{night}'").coalesce(1).write.parquet(os.path.join(landing, str(night)))

    def deliver(name, night):
        part = _glob.glob(os.path.join(landing, str(night), "*.parquet"))[0]
        shutil.copy(part, os.path.join(source, name))

    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    table = os.path.join(scratch_dir, "order_lines")
    write_order_lines(refresh.initial_table(store_lines(spark, tables_dir)), table)
    cp = os.path.join(scratch_dir, "cp")
    for i, night in enumerate(nights[:3]):
        deliver(f"{i:02d}.parquet", night)
    refresh.start_refresh(spark, source, table, cp).awaitTermination()
    for i, night in enumerate(nights[3:-1], start=3):
        deliver(f"{i:02d}.parquet", night)
    deliver("99.parquet", nights[2])
    last = snaps.where(f"snapshot_date = DATE'{nights[-1]}'")
    for piece in range(3):
        last.where(f"(page_no + row_no) % 3 = {piece}").write.mode("append").parquet(source)
        refresh.start_refresh(spark, source, table, cp).awaitTermination()
    # the same checkpoint continues where the first run stopped
    refresh.start_refresh(spark, source, table, cp).awaitTermination()
    got = spark.read.parquet(table).select(*streams.REFRESH_COLUMNS)
    assert_same_rows(got, tables_dir, streams.REFRESH_ORDER_WINDOW_SQL)
