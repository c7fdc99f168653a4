"""Cohorts, reminders, status history, full exports and pages to fetch again."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from shoplens.operators.maintenance import first_snapshot_rows
from shoplens.operators.history import order_status_history
from shoplens.plans import customers, listings
from shoplens.plans.common import store_lines, store_members
from shoplens.sources.exports import WHOLE_CELLS, export_whole, write_csv, write_csv_per_upload


def test_status_runs(spark):
    """Nights 1, 2, 4 and 5 were delivered; order 1 is paid on night 2 and away on night 4."""
    def row(order_id, day, status, line=1):
        return date(2024, 6, day), 1, line, order_id, status, "nan"

    rows = [row(1, 1, "未付款"), row(1, 2, "nan"), row(1, 2, "已付款", 2), row(1, 5, "已付款"),
            row(2, 1, "已付款"), row(2, 2, "已付款"), row(2, 2, "已付款"), row(2, 4, "已付款")]
    snapshots = spark.createDataFrame(rows, "snapshot_date date, page_no int, row_no int, order_id long, money_status string, order_status string")
    found = {(r["order_id"], r["first_night"].day, r["last_night"].day, r["nights"], r["payment_status"], r["order_status"], r["ended"])
             for r in order_status_history(snapshots).collect()}
    assert found == {(1, 1, 1, 1, "未付款", None, "changed"), (1, 2, 2, 1, "已付款", None, "unlisted"),
                     (1, 5, 5, 1, "已付款", None, None), (2, 1, 4, 3, "已付款", None, "unlisted")}


def test_rows_at_one_position_sort_by_the_tables_columns(spark):
    """Made-up rows: the smaller SKU wins although its purchase time is later; NULL comes first."""
    typed = spark.createDataFrame(
        [(1, "b", 5, 1, None), (1, "a", 5, 2, None), (2, "a", None, 9, None), (2, "a", 3, 1, None)], "order_id long, sku string, quantity int, minute int, product string",
    ).selectExpr("DATE'2024-06-30' snapshot_date", "1 page_no", "1 row_no", "product", "sku", "quantity", "1.0 line_total", "order_id",
                 "make_timestamp_ntz(2024, 6, 1, 0, minute, 0) purchase_ts")
    rows, _ = first_snapshot_rows(typed)
    assert {(r.order_id, r.sku, r.quantity) for r in rows.collect()} == {(1, "a", 5), (2, "a", None)}


def test_export_keeps_every_cell(spark, scratch_dir):
    """The texts are made up to hold everything that CSV treats specially."""
    texts = ['a,b', 'say "hi"', '"', '""', "two\nlines", "two\r\nlines", "\r", "\n", "back\\slash", "\\", '\\"', "  outer  ", "\t", "\u3000x",
             "#", "面膜", "null", "\ufeffx", "x" * 100_000, "", None]
    rows = [(i, t, datetime(2024, 6, 1, 10, 0, 0, i)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "n long, text string, at timestamp_ntz").repartition(3)
    back = {r["n"]: (r["text"], r["at"]) for r in export_whole(df, f"{scratch_dir}/whole").collect()}
    assert back == {i: (t or None, at) for i, t, at in rows}
    assert export_whole(df.where("n < 0"), f"{scratch_dir}/empty").count() == 0

    write_csv(df.select("n", "text"), f"{scratch_dir}/report.csv", single_file=True)
    write_csv_per_upload(df.select("n", "text", (df.n % 3).alias("part")), f"{scratch_dir}/uploads", "part")
    for folder in ("report.csv", "uploads"):
        reader = spark.read.options(multiLine=True, lineSep="\n", **WHOLE_CELLS)
        assert {int(r["n"]): r["text"] or None for r in reader.csv(f"{scratch_dir}/{folder}").collect()} == {i: t or None for i, t, _ in rows}


def test_export_is_accounted_for_in_the_pass_that_checks_it(spark, odd_tables_dir, scratch_dir):
    lines, members = store_lines(spark, odd_tables_dir), store_members(spark, odd_tables_dir)
    done = listings.run_full_export(lines, members, f"{scratch_dir}/reports")
    assert "FileScan csv" not in str(done._jdf.queryExecution().executedPlan())
    empty = listings.run_full_export(lines.where("line_seq < 0"), members.where("member_seq < 0"), f"{scratch_dir}/empty").collect()
    assert [(r.report, r.is_total, r.month, r.records, r.line_total) for r in empty] == [("orders", True, None, 0, 0), ("members", True, None, 0, None)]
    with pytest.raises(RuntimeError, match="written were"):
        listings.run_full_export(lines, members, f"{scratch_dir}/reports", mode="append")
