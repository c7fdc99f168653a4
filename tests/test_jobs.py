"""End-to-end jobs: load, dashboards, CSV tools and table maintenance."""

from __future__ import annotations

import csv
import glob
import json
import os
from datetime import date

from shoplens.__main__ import main
from shoplens.operators import maintenance as mnt
from shoplens.operators import reports as rep
from shoplens.plans import listings
from shoplens.plans.common import store_lines
from shoplens.sources.exports import read_export_csv, write_csv, write_csv_per_upload
from shoplens.sources.schemas import MEMBER_EXPORTS, ORDER_EXPORTS
from shoplens.sources.tables import read_table
from tests.compare import rows_of_spark

TODAY = date(2024, 7, 1)


def _load(spark, tables_dir, scratch_dir):
    warehouse = os.path.join(scratch_dir, "warehouse")
    main(["load", "--tables", tables_dir, "--out", warehouse])
    return warehouse


def _write_upload_csvs(rows, columns, folder, upload_key):
    """Writes each upload's rows as one CSV file, as an uploaded export would be."""
    os.makedirs(folder, exist_ok=True)
    by_upload = {}
    for r in rows:
        by_upload.setdefault(r[upload_key], []).append(r)
    for i, (uid, group) in enumerate(sorted(by_upload.items())):
        ext = ".CSV" if i % 2 else ".csv"
        with open(os.path.join(folder, f"upload_{uid}{ext}"), "w", newline="", encoding="utf-8") as fh:
            w = csv.writer(fh)
            w.writerow(columns)
            for r in group:
                w.writerow(["" if r[c] is None else r[c] for c in columns])
    with open(os.path.join(folder, "notes.txt"), "w", encoding="utf-8") as fh:
        fh.write("not an upload\n")


def test_brand_report_csv_round_trip(spark, tables_dir, scratch_dir):
    exports = read_table(spark, tables_dir, "order_exports")
    rows = [r.asDict() for r in exports.collect()]
    folder = os.path.join(scratch_dir, "uploads")
    _write_upload_csvs(rows, exports.columns, folder, "upload_id")
    read = read_export_csv(spark, folder, ORDER_EXPORTS).drop("upload")
    assert read.count() == len(rows)
    via_csv = rep.brand_report(read, "D")
    direct = listings.brand_report(spark, tables_dir)
    cols = direct.columns

    def norm(df):
        return sorted(tuple("" if v is None else str(v) for v in r) for r in df.select(*cols).collect())
    assert norm(via_csv) == norm(direct)
    out = os.path.join(scratch_dir, "brand_out")
    write_csv_per_upload(via_csv, out, "upload_id")
    per_upload = [d for d in os.listdir(out) if d.startswith("upload_id=")]
    assert len(per_upload) == len({r["upload_id"] for r in rows})
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(out)
    assert back.count() == via_csv.count()
    first = glob.glob(os.path.join(out, per_upload[0], "*.csv"))
    assert len(first) == 1
    header = open(first[0], encoding="utf-8").readline().strip().split(",")
    assert header[0] == "is_total" and "buyer" not in header


def test_messaging_tag_list_csv(spark, tables_dir, scratch_dir):
    exports = read_table(spark, tables_dir, "member_exports")
    rows = [r.asDict() for r in exports.collect()]
    folder = os.path.join(scratch_dir, "member_uploads")
    _write_upload_csvs(rows, exports.columns, folder, "upload_id")
    read = read_export_csv(spark, folder, MEMBER_EXPORTS)
    got = rep.messaging_tag_list(read.drop("upload"))
    direct = listings.messaging_tag_list(spark, tables_dir)
    # empty cells become NULL in CSV, so compare on the ids that are not blank
    assert sorted(rows_of_spark(got.where("trim(userid) != ''"))) == sorted(
        rows_of_spark(direct.where("trim(userid) != ''")))


def test_order_report_csv(spark, tables_dir, scratch_dir):
    report = listings.order_report(spark, tables_dir)
    out = os.path.join(scratch_dir, "order_report")
    write_csv(report, out, single_file=True)
    files = glob.glob(os.path.join(out, "*.csv"))
    assert len(files) == 1
    with open(files[0], encoding="utf-8") as fh:
        data = list(csv.reader(fh))
    assert data[0] == report.columns
    assert len(data) - 1 == report.count()
    assert "index" not in data[0][0].lower()


def test_vanished_day_is_cleared(spark, tables_dir, scratch_dir):
    warehouse = _load(spark, tables_dir, scratch_dir)
    table = os.path.join(warehouse, "order_lines")
    rows, _ = mnt.typed_snapshot_rows(read_table(spark, tables_dir, "order_snapshots"))
    night = date(2024, 6, 30)
    days = mnt.window_days(night)
    gone = date(2024, 6, 20)
    fresh = mnt.night_rows_as_lines(rows, night, days).where(f"purchase_day != DATE'{gone}'")
    mnt.write_window(spark, fresh, table, days)
    left = spark.read.parquet(table).where(f"purchase_day = DATE'{gone}'").count()
    assert left == 0
    assert spark.read.parquet(table).where("purchase_day < DATE'2024-06-11'").count() > 0


def test_report_jobs(spark, tables_dir, scratch_dir):
    from shoplens.plans.common import store_members
    lines, mems = store_lines(spark, tables_dir), store_members(spark, tables_dir)
    out = os.path.join(scratch_dir, "user_record")
    listings.run_user_record(spark, mems, lines, listings.MEMBER_IDS, TODAY, out)
    with open(glob.glob(os.path.join(out, "*.csv"))[0], encoding="utf-8") as fh:
        data = list(csv.DictReader(fh))
    ids = [int(r["member_id"]) for r in data]
    assert ids == sorted(ids, reverse=True) and set(ids) <= {10000, 10001, 10002}
    assert len(data) == listings.user_record(spark, tables_dir).count()

    job = listings.run_order_search(lines, mems, listings.ORDER_SEARCH, number=1)
    assert job["page"].count() <= 60
    assert job["match_count"].collect()[0]["matches"] == listings.order_search(spark, tables_dir).count()
    assert job["freshness"].collect()[0]["newest_purchase_ts"] is not None


def test_upload_jobs_from_csv(spark, tables_dir, scratch_dir):
    exports = read_table(spark, tables_dir, "order_exports")
    folder = os.path.join(scratch_dir, "uploads")
    _write_upload_csvs([r.asDict() for r in exports.collect()], exports.columns, folder, "upload_id")
    out = os.path.join(scratch_dir, "brand")
    listings.run_brand_report(spark, folder, "D", out)
    uploads = sorted(d for d in os.listdir(out) if d.startswith("upload="))
    assert len(uploads) == exports.select("upload_id").distinct().count()
    assert all(len(glob.glob(os.path.join(out, d, "*.csv"))) == 1 for d in uploads)
    members = read_table(spark, tables_dir, "member_exports")
    mfolder = os.path.join(scratch_dir, "member_uploads")
    _write_upload_csvs([r.asDict() for r in members.collect()], members.columns, mfolder, "upload_id")
    mout = os.path.join(scratch_dir, "tags")
    listings.run_messaging_tag_list(spark, mfolder, mout)
    first = glob.glob(os.path.join(mout, "upload=*", "*.csv"))[0]
    assert open(first, encoding="utf-8").readline().strip() == "userid,tag1"


def csv_rows(folder: str) -> list[dict]:
    """The rows of all part files of a report."""
    rows = []
    for path in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(path, encoding="utf-8") as fh:
            rows += csv.DictReader(fh)
    return rows


def test_csv_report_jobs(spark, tables_dir, scratch_dir):
    from shoplens.plans.common import store_members
    lines, mems = store_lines(spark, tables_dir), store_members(spark, tables_dir)
    orders_out, members_out = os.path.join(scratch_dir, "orders.csv"), os.path.join(scratch_dir, "members.csv")
    listings.run_order_report(lines, listings.ORDER_SEARCH, orders_out)
    listings.run_member_report(mems, listings.MEMBER_SEARCH, members_out)
    rows = csv_rows(orders_out)
    assert len(rows) == listings.order_report(spark, tables_dir).count()
    assert sum(r["is_total"] == "true" for r in rows) == 1 and "line_seq" not in rows[0]
    members = csv_rows(members_out)
    assert len(members) == listings.member_report(spark, tables_dir).count()
    assert "member_seq" not in members[0] and "tier_code" in members[0]
