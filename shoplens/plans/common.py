"""Shared pieces of the dashboard jobs: inputs, reporting day and writers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions import Period
from shoplens.functions.parse import parse_ts
from shoplens.operators.loading import lines_only, load_members
from shoplens.sources.exports import write_json
from shoplens.sources.tables import read_table
from shoplens.work import fresh_folder, materialize, stored, work_root

__all__ = ["REPORTING_DAY", "fresh_folder", "materialize", "store_lines", "store_members", "stored", "work_root",
           "write_json_records"]

# Reporting day of the registered dashboard queries: the shop's stores hold
# purchases up to 2024-06-30, so the dashboards are computed "as of" the
# next morning.  Every job also accepts the day as a parameter.
REPORTING_DAY = date(2024, 7, 1)


def store_lines(spark: SparkSession, tables_dir: str, period: Period | None = None) -> DataFrame:
    """The typed, de-duplicated order lines of the raw store in ``tables_dir``.

    With a short ``period`` only orders with a line in it are loaded, each of
    them whole, so that the first loaded line still wins; the rest of the
    history is read but not shuffled.  Lines outside the period can remain.
    """
    raw = read_table(spark, tables_dir, "shop_order_lines")
    if period:
        recent = raw.where(period.contains(parse_ts(F.col("purchase_date")))).select("order_id").distinct()
        raw = raw.join(recent, "order_id", "left_semi")
    return lines_only(raw)


def store_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed members (first loaded record per id) of the raw store in ``tables_dir``."""
    return load_members(read_table(spark, tables_dir, "shop_members"))


def write_json_records(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """JSON records of a dashboard view (see :func:`shoplens.sources.exports.write_json`).

    An existing output is kept (the write fails) unless ``mode`` says otherwise.
    """
    write_json(df, path, mode, single_file)


