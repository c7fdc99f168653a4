"""Command-line runner for the nightly jobs.

Examples::

    spark-submit -m shoplens load --tables /data/shop --out /warehouse/shop
    python -m shoplens dashboards --warehouse /warehouse/shop --out /reports/2024-07-01 --today 2024-07-01
    python -m shoplens refresh --snapshots /landing/snapshots --table /warehouse/shop/order_lines \\
        --checkpoint /checkpoints/refresh

``--tables`` is a folder holding the raw stores as ``<store>.parquet``; the
dashboards read the typed tables the load job writes, so every period filter
prunes ``purchase_day`` partitions instead of scanning history.
Every job takes the reporting day as a parameter; none reads the clock.
"""

from __future__ import annotations

import argparse
import os
from datetime import date

from pyspark.sql import SparkSession

from shoplens.plans import ingest, nightly
from shoplens.sources.tables import read_table
from shoplens.streaming import hourly, members, overdue, refresh


def _session() -> SparkSession:
    return (SparkSession.builder.appName("shoplens")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .config("spark.sql.session.timeZone", "UTC")
            .getOrCreate())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoplens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("load", help="type and de-duplicate the raw stores into tables")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("dashboards", help="write every dashboard view as JSON records")
    p.add_argument("--warehouse", required=True, help="folder written by the load job")
    p.add_argument("--out", required=True)
    p.add_argument("--today", required=True, type=date.fromisoformat)

    p = sub.add_parser("nightly", help="take in new members, restate recent orders and write every dashboard view")
    p.add_argument("--warehouse", required=True, help="folder written by the load job")
    p.add_argument("--tables", required=True, help="folder with the night's order_snapshots and backoffice_pages")
    p.add_argument("--today", required=True, type=date.fromisoformat)

    p = sub.add_parser("extract-pages", help="extract order lines and members from saved pages")
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("refresh", help="apply nightly order snapshots (stream, available-now)")
    p.add_argument("--snapshots", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)

    p = sub.add_parser("ingest-members", help="append new members from saved pages (stream)")
    p.add_argument("--pages", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--checkpoint", required=True)

    p = sub.add_parser("hourly-sales", help="keep hourly sales current from the order-line store (stream)")
    p.add_argument("--lines", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--checkpoint", required=True)

    p = sub.add_parser("overdue-alerts", help="keep the overdue purchases of repeat buyers current from the order-line store (stream)")
    p.add_argument("--lines", required=True)
    p.add_argument("--state", required=True)
    p.add_argument("--checkpoint", required=True)

    for name in ("load", "dashboards", "extract-pages"):
        sub.choices[name].add_argument("--overwrite", action="store_true",
                                       help="replace existing outputs (by default an existing output is kept and the job stops)")
    args = parser.parse_args(argv)
    mode = "overwrite" if getattr(args, "overwrite", False) else "errorifexists"
    spark = _session()
    if args.job == "load":
        ingest.run_load_order_lines(spark, args.tables, os.path.join(args.out, "order_lines"),
                                    os.path.join(args.out, "order_lines_quarantine"), mode)
        ingest.run_load_members(spark, args.tables, os.path.join(args.out, "members"), mode)
    elif args.job == "dashboards":
        nightly.write_dashboards(spark, *nightly.current_tables(spark, args.warehouse), args.out, args.today, mode)
    elif args.job == "nightly":
        nightly.run_night(spark, args.warehouse, read_table(spark, args.tables, "order_snapshots"),
                          read_table(spark, args.tables, "backoffice_pages"), args.today).show(truncate=False)
    elif args.job == "extract-pages":
        ingest.run_extract_pages(spark, read_table(spark, args.tables, "backoffice_pages"), args.out, mode)
    elif args.job == "refresh":
        refresh.start_refresh(spark, args.snapshots, args.table, args.checkpoint).awaitTermination()
    elif args.job == "ingest-members":
        members.start_member_ingest(spark, args.pages, args.table, args.checkpoint).awaitTermination()
    elif args.job == "hourly-sales":
        hourly.start_hourly_sales(spark, args.lines, args.state, args.checkpoint).awaitTermination()
    elif args.job == "overdue-alerts":
        overdue.start_overdue_alerts(spark, args.lines, args.state, args.checkpoint).awaitTermination()


if __name__ == "__main__":
    main()
