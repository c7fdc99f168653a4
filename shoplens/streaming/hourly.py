"""Hourly sales kept current from the order-line store read as a stream.

Lines arrive in load order.  The first arrival of an (order_id, product)
pair - the lowest ``line_seq`` - is the one that counts; later crawl repeats
are ignored.  A line counts in its purchase hour however late it arrives
(no watermark drops anything).  Distinct orders per hour cannot be summed
across batches, so each micro-batch records its newly counted lines and
recomputes only the months it touched, overwriting those month partitions
of the result table.

State lives in three tables: ``keys`` (every (order_id, product) counted so
far, partitioned by order-id block), ``counted`` (the counted lines,
partitioned by month, for recomputing hours) and ``hours`` (the result,
partitioned by month).  Order ids grow over time, so a batch of new lines
falls into a few recent blocks and only those blocks of ``keys`` are read to
reject repeats - the per-batch cost follows the batch, not the history.
All writes are keyed by the batch, so a batch replayed after a failure
rewrites the same files instead of counting twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import date_lit
from shoplens.operators.loading import keep_first, type_order_lines
from shoplens.sources.schemas import RAW_ORDER_LINES

COUNTED_SCHEMA = ("order_id bigint, product string, line_seq bigint, hour_start timestamp_ntz, "
                  "line_total decimal(18,2), readable boolean, month date, batch_id bigint")
HOURS_SCHEMA = "hour_start timestamp_ntz, revenue decimal(18,2), orders bigint, lines bigint, month date"
KEYS_SCHEMA = "order_id bigint, product string, block bigint, batch_id bigint"

# Orders per block of the key table (order ids are assigned in increasing order).
ORDER_BLOCK = 100_000


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A partitioned state table, or an empty one before the first batch has written it."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def first_arrivals(batch: DataFrame) -> DataFrame:
    """The batch's lowest-``line_seq`` row per (order_id, product), typed, with its hour."""
    typed = keep_first(type_order_lines(batch), ["order_id", "product"], [F.col("line_seq").asc()])
    ts = F.col("purchase_ts")
    # built from the wall-clock fields, so no session time zone is involved
    hour = F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))
    return typed.select(
        "order_id", "product", "line_seq", hour.alias("hour_start"), "line_total",
        (F.col("purchase_ts").isNotNull() & F.col("line_total").isNotNull()).alias("readable"),
        F.trunc(F.to_date(hour), "month").alias("month"))


def apply_lines_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str,
                      block_size: int = ORDER_BLOCK) -> None:
    """Count the batch's first arrivals and recompute the months they touch.

    Keys counted by earlier batches block their repeats; only the order-id
    blocks present in the batch are read.  The batch's own rows are written
    to (block, batch) and (month, batch) partitions with dynamic overwrite,
    so a replay of the same batch replaces them rather than adding to them.
    """
    keys_path = os.path.join(state_dir, "keys")
    counted_path, hours_path = os.path.join(state_dir, "counted"), os.path.join(state_dir, "hours")
    arrivals = first_arrivals(batch).withColumn("block", F.floor(F.col("order_id") / block_size).cast("bigint"))
    arrivals = arrivals.persist()
    try:
        seen = (read_state(spark, keys_path, KEYS_SCHEMA)
                .where(F.col("batch_id") < batch_id)
                .join(arrivals.select("block").distinct(), "block", "left_semi")
                .select("order_id", "product"))
        key = (arrivals["order_id"] == seen["order_id"]) & arrivals["product"].eqNullSafe(seen["product"])
        new = (arrivals.join(seen, key, "left_anti")
               .withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist())
        (new.select("order_id", "product", "block", "batch_id").hint("rebalance", "block")
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("block", "batch_id").parquet(keys_path))
        (new.drop("block").hint("rebalance", "month").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("month", "batch_id").parquet(counted_path))
        months = sorted(r["month"] for r in new.where("readable").select("month").distinct().collect())
        new.unpersist()
        if not months:
            return
        touched = (read_state(spark, counted_path, COUNTED_SCHEMA)
                   .where(F.col("readable") & F.col("month").isin([date_lit(m) for m in months])
                          & (F.col("batch_id") <= batch_id)))
        hours = (touched.groupBy("month", "hour_start")
                 .agg(F.sum("line_total").cast("decimal(18,2)").alias("revenue"),
                      F.count_distinct("order_id").alias("orders"),
                      F.count("*").alias("lines")))
        (hours.select("hour_start", "revenue", "orders", "lines", "month").repartition("month")
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("month").parquet(hours_path))
    finally:
        arrivals.unpersist()


def start_hourly_sales(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the hourly-sales stream over order-line files that the path or pattern ``source`` names (``availableNow``)."""
    reader = spark.readStream.schema(RAW_ORDER_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def each(batch: DataFrame, batch_id: int) -> None:
        apply_lines_batch(spark, batch, batch_id, state_dir)

    return (stream.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def read_hours(spark: SparkSession, state_dir: str) -> DataFrame:
    return read_state(spark, os.path.join(state_dir, "hours"), HOURS_SCHEMA).select(
        "hour_start", "revenue", "orders", "lines")
