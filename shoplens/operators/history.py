"""What nightly snapshots of the order listing tell about an order over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.parse import nan_to_null


def order_status_history(snapshots: DataFrame) -> DataFrame:
    """One row per order and longest run of successive nights that list it with the same statuses.

    An order's status on a night is the first known one in listing order.
    ``ended`` tells why a run stopped: the order was 'changed' or 'unlisted'
    on the next night; NULL if the run reaches the newest night.  A night
    without the order ends the run.  Rows delivered twice change nothing.
    """
    def first_known(column: str):
        status = nan_to_null(column)
        return F.min(F.when(status.isNotNull(), F.struct("page_no", "row_no", status.alias("status"))))["status"]

    # One row per night: a single ordered window over the calendar of deliveries.
    calendar = Window.orderBy("snapshot_date")
    nights = snapshots.select("snapshot_date").distinct().select(
        "snapshot_date", F.lag("snapshot_date").over(calendar).alias("night_before"),
        F.lead("snapshot_date").over(calendar).alias("night_after"))
    listed = (snapshots.groupBy("order_id", "snapshot_date")
              .agg(first_known("money_status").alias("payment_status"), first_known("order_status").alias("order_status"))
              .join(nights, "snapshot_date"))

    by_night = Window.partitionBy("order_id").orderBy("snapshot_date")
    continues = (F.lag("snapshot_date").over(by_night).eqNullSafe(F.col("night_before"))
                 & F.lag("payment_status").over(by_night).eqNullSafe(F.col("payment_status"))
                 & F.lag("order_status").over(by_night).eqNullSafe(F.col("order_status"))
                 & F.col("night_before").isNotNull())
    ended = (F.when(F.col("night_after").isNull(), F.lit(None).cast("string"))
             .when(F.lead("snapshot_date").over(by_night).eqNullSafe(F.col("night_after")), F.lit("changed"))
             .otherwise(F.lit("unlisted")))
    runs = (listed.withColumn("starts", F.when(continues, 0).otherwise(1)).withColumn("ended", ended)
            .withColumn("run", F.sum("starts").over(by_night)))
    return (runs.groupBy("order_id", "run")
            .agg(F.min("snapshot_date").alias("first_night"), F.max("snapshot_date").alias("last_night"),
                 F.count("*").cast("int").alias("nights"), F.first("payment_status").alias("payment_status"),
                 F.first("order_status").alias("order_status"), F.max_by("ended", "snapshot_date").alias("ended"))
            .drop("run"))
