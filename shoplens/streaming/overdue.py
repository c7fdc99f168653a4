"""Repeat buyers whose next purchase is overdue, kept current from the order-line store read as a stream.

Each micro-batch stores its lines and works out anew the members that its
orders belong to, so late lines correct earlier reports.  What is kept for a
member are the days on which each purchase becomes overdue, so a member is
reported on that day without any further line of theirs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import date_lit
from shoplens.operators.loading import is_readable_line, keep_first, type_order_lines
from shoplens.operators.repurchase import overdue_orders
from shoplens.sources.schemas import RAW_ORDER_LINES

KEPT = ("line_seq", "order_id", "product", "payment_status", "unit_price", "line_total", "purchase_ts", "member_id", "buyer_name")


def _write(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows, in place of those of an earlier try of the same batch."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(path))


def apply_lines_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Store the batch's lines and the overdue days of all members with a line in one of its orders."""
    _write(type_order_lines(batch).select(*KEPT), f"{state_dir}/lines", batch_id)
    stored = spark.read.parquet(f"{state_dir}/lines").where(F.col("batch_id") <= batch_id)
    touched = stored.where(F.col("batch_id") == batch_id).select("order_id").distinct()
    _write(stored.join(touched, "order_id", "left_semi").where("member_id is not null").select("member_id").distinct(), f"{state_dir}/members", batch_id)
    members = spark.read.parquet(f"{state_dir}/members").where(F.col("batch_id") == batch_id).select("member_id")
    orders = stored.join(members, "member_id", "left_semi").select("order_id").distinct()
    lines = keep_first(stored.join(orders, "order_id", "left_semi"), ["order_id", "product"], [F.col("line_seq").asc()]).where(is_readable_line())
    _write(overdue_orders(lines).join(members, "member_id", "left_semi"), f"{state_dir}/overdue", batch_id)


def start_overdue_alerts(spark: SparkSession, source: str, state_dir: str, checkpoint: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream over order-line files that the path or pattern ``source`` names (``availableNow``)."""
    reader = spark.readStream.schema(RAW_ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_lines_batch(batch.sparkSession, batch, batch_id, state_dir)

    return reader.parquet(source).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_alerts(spark: SparkSession, state_dir: str, today) -> DataFrame:
    """(member_id, order_id, mean_gap, overdue_since, returned_on): each purchase that has become overdue by ``today``, once.

    A member's rows are those of the last batch that had lines of theirs.
    """
    latest = spark.read.parquet(f"{state_dir}/members").groupBy("member_id").agg(F.max("batch_id").alias("batch_id"))
    return (spark.read.parquet(f"{state_dir}/overdue").where(F.col("overdue_since") <= date_lit(today))
            .join(latest, ["member_id", "batch_id"], "left_semi").drop("batch_id"))
