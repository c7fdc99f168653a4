"""Table maintenance: restating the recent order window and trimming members.

The back office changes recent orders after the fact (payment arrives, an
order is cancelled or deleted), so every night a crawl of the last 20 days
replaces that window in the order-line table.  Older days are never touched.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import Period, date_lit, ts_lit
from shoplens.functions.calendar import as_date
from shoplens.operators.loading import LINE_COLUMNS, is_readable_line, keep_first, quarantine_reason, type_order_lines

# Columns of typed snapshot rows that don't belong to the listed row itself.
NOT_LISTED = ("snapshot_date", "page_no", "row_no", "purchase_day", "batch_id")


def snapshot_window(snapshot_date, cfg: ShopConfig = DEFAULT) -> Period:
    """Purchase days covered by a night's crawl: that day and the 19 before it."""
    d = as_date(snapshot_date)
    return Period(d - timedelta(days=cfg.restatement_days - 1), d + timedelta(days=1))


def typed_snapshot_rows(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """:func:`first_snapshot_rows` of raw snapshots."""
    return first_snapshot_rows(type_order_lines(snapshots))


def first_snapshot_rows(typed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed snapshot rows, one per (night, order_id, product), and the quarantined ones.

    Exact repeats of a night (a night delivered twice) count once; rows
    equal in (order_id, product), NULL equal to NULL, keep the smallest
    (page_no, row_no); of rows tied on those the one that sorts first by its
    other columns, in the table's order (NULL first), stays.  Rows with an unreadable purchase time or line total
    go to the quarantine ``(snapshot_date, page_no, row_no, order_id, reason)``.
    """
    tiebreak = [F.col(c).asc_nulls_first() for c in typed.columns if c not in NOT_LISTED]
    typed = keep_first(typed, ["snapshot_date", "order_id", "product"],
                       [F.col("page_no").asc(), F.col("row_no").asc(), *tiebreak])
    good = typed.where(is_readable_line())
    bad = typed.where(~is_readable_line()).select(
        "snapshot_date", "page_no", "row_no", "order_id", quarantine_reason().alias("reason"))
    return good, bad


def _as_lines(snapshot_rows: DataFrame) -> DataFrame:
    """Snapshot rows in the order-line layout: NULL load sequence, snapshot date kept."""
    cols = [F.lit(None).cast("bigint").alias("line_seq") if c == "line_seq" else F.col(c) for c in LINE_COLUMNS]
    return snapshot_rows.select(*cols, "snapshot_date")


def replace_order_window(lines: DataFrame, snapshot_rows: DataFrame, snapshot_date,
                         cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Lines outside the night's window plus the night's rows purchased inside it.

    ``snapshot_rows`` are typed rows (:func:`typed_snapshot_rows`).  Lines of
    window days disappear even where the snapshot has nothing for their
    day.  Snapshot rows purchased outside the window are left out.  The
    result has the order-line columns plus ``snapshot_date`` (NULL for
    original lines, whose ``line_seq`` is kept; snapshot rows have none).
    Applying the same night twice gives the same result.
    """
    window = snapshot_window(snapshot_date, cfg)
    night = snapshot_rows.where(F.col("snapshot_date") == date_lit(as_date(snapshot_date)))
    fresh = _as_lines(night.where(window.contains_day("purchase_day")))
    kept = lines.where(~window.contains_day("purchase_day"))
    if "snapshot_date" not in kept.columns:
        kept = kept.withColumn("snapshot_date", F.lit(None).cast("date"))
    return kept.select(*LINE_COLUMNS, "snapshot_date").unionByName(fresh)


def window_days(snapshot_date, cfg: ShopConfig = DEFAULT) -> list[date]:
    return snapshot_window(snapshot_date, cfg).day_list()


def night_rows_as_lines(snapshot_rows: DataFrame, snapshot_date, days: list[date]) -> DataFrame:
    """Typed snapshot rows purchased on ``days``, in the order-line layout.

    ``snapshot_date`` selects one night; ``None`` keeps every night (the
    caller then picks each day's night).
    """
    night = snapshot_rows
    if snapshot_date is not None:
        night = snapshot_rows.where(F.col("snapshot_date") == date_lit(as_date(snapshot_date)))
    return _as_lines(night.where(F.col("purchase_day").isin([date_lit(d) for d in days])))


def write_window(spark: SparkSession, window_rows: DataFrame, table_path: str, days: list[date]) -> None:
    """Replace the given day partitions of a Parquet table partitioned by ``purchase_day``.

    ``window_rows`` hold the new rows of those days (in the table's
    layout).  Days with rows are rewritten with dynamic partition overwrite;
    days without rows are emptied with a static-partition overwrite of no
    rows, through a table of a unique name over the same location (dropping it
    keeps the data).  Statements run in the rows' own session, which inside
    a streaming ``foreachBatch`` is not the caller's.  Partitions outside ``days`` are left untouched.
    """
    import uuid

    fresh = window_rows.where(F.col("purchase_day").isin([date_lit(d) for d in days]))
    present = {r["purchase_day"] for r in fresh.select("purchase_day").distinct().collect()}
    (fresh.hint("rebalance", "purchase_day").write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic").partitionBy("purchase_day").parquet(table_path))
    vanished = [d for d in days if d not in present]
    if not vanished:
        return
    session = fresh.sparkSession
    name = f"window_{uuid.uuid4().hex}"
    data_cols = [f for f in fresh.schema.fields if f.name != "purchase_day"]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    empty = f"empty_{name}"
    fresh.limit(0).drop("purchase_day").createOrReplaceTempView(empty)
    session.sql(f"CREATE TABLE {name} ({ddl}, purchase_day date) USING parquet PARTITIONED BY (purchase_day) "
              f"LOCATION '{table_path}'")
    try:
        cols = ", ".join(f"`{f.name}`" for f in data_cols)
        for day in vanished:
            session.sql(f"INSERT OVERWRITE {name} PARTITION (purchase_day = DATE'{day}') SELECT {cols} FROM {empty}")
    finally:
        session.sql(f"DROP TABLE IF EXISTS {name}")
        session.catalog.dropTempView(empty)


def purge_members(members: DataFrame, cutoff: datetime) -> DataFrame:
    """Members who joined at or before ``cutoff`` (or whose join time is unknown)."""
    return members.where(F.col("join_ts").isNull() | (F.col("join_ts") <= ts_lit(cutoff)))


def new_members_since(stored: DataFrame, candidates: DataFrame, since: DataFrame | None = None) -> DataFrame:
    """Candidates at or after the newest join time, of ``stored`` or of ``since``, and not stored yet.

    With no stored members every candidate with a join time is new.
    Existing members are never updated.
    """
    high = (stored if since is None else since).agg(F.max("join_ts").alias("_high"))
    fresh = (candidates.where(F.col("join_ts").isNotNull())
             .crossJoin(F.broadcast(high))
             .where(F.col("_high").isNull() | (F.col("join_ts") >= F.col("_high")))
             .drop("_high"))
    return fresh.join(stored.select("member_id"), "member_id", "left_anti")
