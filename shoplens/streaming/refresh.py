"""Nightly order-window refresh as a Structured Streaming job.

Every night the back office's last 20 days of orders are crawled again and
delivered as a snapshot file.  This job reads those files as a stream
(declared schema, ``availableNow`` so a scheduler can start it nightly) and
restates the covered days of the day-partitioned order-line table.

Exactly-once behaviour comes from three pieces: the stream checkpoint
(each file is read in exactly one micro-batch, even across restarts), the
delivered rows staged by night and batch, and window writes that are
idempotent (rewriting a day with the same night's rows changes nothing).
Each day ends up with the rows of the latest delivered night that covers it,
however late, often or piecemeal the nights arrive.  There is no watermark: late corrections are exactly what the job
exists to apply.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import date_lit
from shoplens.operators import maintenance as mnt
from shoplens.operators.loading import type_order_lines
from shoplens.sources.schemas import RAW_ORDER_SNAPSHOTS




def winning_nights(nights: list[date], cfg: ShopConfig = DEFAULT) -> dict[date, date]:
    """Day -> the latest of the delivered nights whose window covers it (bounded by nights times window)."""
    return {day: night for night in sorted(nights) for day in mnt.window_days(night, cfg)}


def apply_snapshot_batch(spark: SparkSession, batch: DataFrame, batch_id: int, table_path: str,
                         staging_path: str, quarantine_path: str, cfg: ShopConfig = DEFAULT) -> None:
    """Stage the batch's rows by night, then restate the days that its nights win from all rows staged for them.

    A night may come in pieces, over several batches or runs, or more than
    once.  Staged rows are keyed by night and batch, so a batch replayed
    after a failure replaces its own rows and restates the same days.
    """
    typed = type_order_lines(batch).where(F.col("snapshot_date").isNotNull()).withColumn("batch_id", F.lit(batch_id).cast("long"))
    (typed.hint("rebalance", "snapshot_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("snapshot_date", "batch_id").parquet(staging_path))
    staged = spark.read.schema(typed.schema).parquet(staging_path)
    delivered = staged.select("snapshot_date", "batch_id").distinct().collect()
    fresh = {r["snapshot_date"] for r in delivered if r["batch_id"] == batch_id}
    if not fresh:
        return
    owner = {day: night for day, night in winning_nights([r["snapshot_date"] for r in delivered], cfg).items() if night in fresh}
    rows, bad = mnt.first_snapshot_rows(staged.where(F.col("snapshot_date").isin([date_lit(n) for n in sorted(fresh)])))
    (bad.hint("rebalance", "snapshot_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date").parquet(quarantine_path))
    if owner:
        days = sorted(owner)
        plan = spark.createDataFrame(sorted(owner.items()), "purchase_day date, snapshot_date date")
        window_rows = (mnt.night_rows_as_lines(rows, None, days)
                       .join(F.broadcast(plan), ["purchase_day", "snapshot_date"], "left_semi"))
        mnt.write_window(spark, window_rows, table_path, days)


def start_refresh(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                  staging_path: str | None = None, quarantine_path: str | None = None,
                  cfg: ShopConfig = DEFAULT) -> StreamingQuery:
    """Start the refresh stream over snapshot files that the path or pattern ``source`` names (``availableNow``).

    The staged nights belong to the checkpoint, whose batches they are keyed by.
    """
    staging_path = staging_path or checkpoint.rstrip("/") + "_nights"
    quarantine_path = quarantine_path or table_path.rstrip("/") + "_snapshot_quarantine"
    stream = spark.readStream.schema(RAW_ORDER_SNAPSHOTS).parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_snapshot_batch(batch.sparkSession, batch, batch_id, table_path, staging_path, quarantine_path, cfg)

    return (stream.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def initial_table(lines: DataFrame) -> DataFrame:
    """Loaded lines in the refreshed table's layout (``snapshot_date`` NULL)."""
    return lines.withColumn("snapshot_date", F.lit(None).cast("date"))
