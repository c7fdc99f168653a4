"""The whole nightly run over the tables that the load job writes.

A night takes in new members, restates the last 20 days of orders and computes
the six dashboard analyses from the result.  It never changes what is stored:
its rows go to folders of their own, and they count from the moment at which the
night is entered in the log, after everything else is written.  So a run that
fails leaves the tables as they were, and one that is repeated leaves the same
tables.  Readers get them from :func:`current_tables`.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import date_lit, trailing_year, yesterday
from shoplens.functions.calendar import as_date
from shoplens.operators import maintenance as mnt
from shoplens.operators.distributed import with_positions
from shoplens.operators.loading import cluster_by_day, lines_in_order
from shoplens.plans import consumption, customers, ingest, overview, profile, rfm
from shoplens.plans.common import REPORTING_DAY, fresh_folder
from shoplens.sources import pages as pg
from shoplens.sources.schemas import MEMBERS, ORDER_LINES
from shoplens.sources.tables import read_table
from shoplens.streaming.hourly import read_state
from shoplens.streaming.members import as_members
from shoplens.streaming.refresh import winning_nights

LOG = "night date, run string, attempt int, reports string, `table` string, before long, removed long, added long, after long"

ANALYSED = ("line_seq", "order_id", "product", "sku", "quantity", "unit_price", "line_total", "payment_status", "purchase_ts", "purchase_day",
            "member_id", "buyer_name", "address")
"""Columns of the order lines that the dashboards read."""


def _schema(struct) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in struct.fields) + ", night date, run string"


def finished_nights(spark: SparkSession, warehouse: str) -> dict[date, tuple[int, str]]:
    """Attempt and run that count for each finished night: the last ones (a row per night comes to the driver)."""
    log = read_state(spark, f"{warehouse}/nights/log", LOG)
    last = log.groupBy("night").agg(F.max(F.struct("attempt", "run")).alias("last"))
    return {r["night"]: tuple(r["last"]) for r in last.collect()}


def tables_after(spark: SparkSession, warehouse: str, runs: dict[date, str]) -> tuple[DataFrame, DataFrame]:
    """Order lines and members with the given runs of nights applied; each purchase day is the latest night's that covers it."""
    lines, members = spark.read.parquet(f"{warehouse}/order_lines"), spark.read.parquet(f"{warehouse}/members")
    if not runs:
        return lines, members
    owners = winning_nights(list(runs))
    days = spark.createDataFrame([(day, night, runs[night]) for day, night in owners.items()], "purchase_day date, night date, run string")
    restated = read_state(spark, f"{warehouse}/nights/order_lines", _schema(ORDER_LINES)).join(F.broadcast(days), days.columns, "left_semi")
    added = read_state(spark, f"{warehouse}/nights/members", _schema(MEMBERS)).where(F.col("run").isin(list(runs.values())))
    return (lines.where(~F.col("purchase_day").isin([date_lit(day) for day in owners])).unionByName(restated.select(*lines.columns)),
            members.unionByName(added.select(*members.columns)))


def current_tables(spark: SparkSession, warehouse: str) -> tuple[DataFrame, DataFrame]:
    """Order lines and members as the last finished night left them."""
    return tables_after(spark, warehouse, {night: run for night, (_, run) in finished_nights(spark, warehouse).items()})


def write_dashboards(spark: SparkSession, lines: DataFrame, members: DataFrame, out: str, today, mode: str = "errorifexists") -> None:
    """Write the six dashboard analyses as JSON records below ``out``.

    They run side by side: each has many small steps, which alone leave most of a cluster idle.
    """
    year = trailing_year(today)
    analyses = [
        lambda: consumption.run_consumption_report(spark, lines, f"{out}/consumption", today, mode=mode),
        lambda: overview.run_daily_overview(spark, lines, members, f"{out}/overview", today, mode=mode),
        lambda: profile.run_customer_profile(spark, lines, members, f"{out}/profile", today, mode=mode),
        lambda: customers.run_new_vs_returning(spark, lines, f"{out}/customers", year, mode=mode),
        lambda: customers.run_repurchase_analysis(spark, lines, f"{out}/repurchase", today, mode=mode),
        lambda: rfm.run_rfm_analysis(spark, lines, f"{out}/rfm", year, mode=mode),
    ]
    with ThreadPoolExecutor(len(analyses)) as pool:
        for running in [pool.submit(inheritable_thread_target(analysis)) for analysis in analyses]:
            running.result()


def run_night(spark: SparkSession, warehouse: str, snapshots: DataFrame, pages: DataFrame, today) -> DataFrame:
    """Apply the night before ``today`` and return its entries in the log, one for each table.

    Members that joined since the newest loaded one and aren't stored yet are
    added first.  Then the night's rows of ``snapshots`` replace the order lines
    purchased on its 20 days, and count as loaded after all stored ones.
    """
    night, run = yesterday(as_date(today)), uuid.uuid4().hex
    finished = finished_nights(spark, warehouse)
    earlier = {n: r for n, (_, r) in finished.items() if n < night}
    lines, members = tables_after(spark, warehouse, earlier)
    window, place = mnt.snapshot_window(night), f"night={night}/run={run}"

    new_members = mnt.new_members_since(members, pg.first_fetched_members(pages), spark.read.parquet(f"{warehouse}/members"))
    as_members(new_members).write.parquet(f"{warehouse}/nights/members/{place}")
    before, removed, last = lines.agg(F.count("*"), F.count_if(window.contains_day("purchase_day")), F.coalesce(F.max("line_seq"), F.lit(0))).first()
    listed, _ = mnt.typed_snapshot_rows(snapshots.where(F.col("snapshot_date") == date_lit(night)))
    listed = with_positions(listed.where(window.contains_day("purchase_day")), ["page_no", "row_no", "order_id", "product"])
    new_lines = listed.withColumn("line_seq", F.col("position") + F.lit(last)).select(*ORDER_LINES.names)
    cluster_by_day(new_lines).write.partitionBy("purchase_day").parquet(f"{warehouse}/nights/order_lines/{place}")

    mine = lambda table: read_state(spark, f"{warehouse}/nights/{table}", _schema(MEMBERS if table == "members" else ORDER_LINES)).where(F.col("run") == run).count()
    counts = [("members", members.count(), 0, mine("members")), ("order_lines", before, removed, mine("order_lines"))]
    reports = f"{warehouse}/nights/reports/{place}"
    lines, members = tables_after(spark, warehouse, earlier | {night: run})
    # The analyses read the lines many times: few files in order of days serve them better than a folder for each day.
    analysed = f"{fresh_folder(spark, 'night')}/order_lines"
    lines.select(*ANALYSED).repartitionByRange("purchase_day").write.parquet(analysed)
    write_dashboards(spark, spark.read.parquet(analysed), members, reports, today)
    attempt = finished.get(night, (0, ""))[0] + 1
    entries = [(night, run, attempt, reports, table, b, r, a, b - r + a) for table, b, r, a in counts]
    spark.createDataFrame(entries, LOG).coalesce(1).write.mode("append").parquet(f"{warehouse}/nights/log")
    return spark.read.schema(LOG).parquet(f"{warehouse}/nights/log").where(F.col("run") == run)


def store_tables(spark: SparkSession, tables_dir: str, warehouse: str) -> None:
    """Load both raw stores into ``warehouse``, the order lines in few files in order of purchase times."""
    lines_in_order(read_table(spark, tables_dir, "shop_order_lines"), "purchase_date").write.parquet(f"{warehouse}/order_lines")
    ingest.run_load_members(spark, tables_dir, f"{warehouse}/members")


def nightly_run(spark: SparkSession, tables_dir: str, today=REPORTING_DAY) -> DataFrame:
    """Load both stores, apply the night before ``today``, and account for the rows of each table."""
    warehouse = fresh_folder(spark, "nightly")
    store_tables(spark, tables_dir, warehouse)
    return run_night(spark, warehouse, read_table(spark, tables_dir, "order_snapshots"), read_table(spark, tables_dir, "backoffice_pages"),
                     today).select("table", "before", "removed", "added", "after")
