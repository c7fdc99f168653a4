"""Hours whose revenue, orders or sign-ups fell outside what that hour of the week usually has."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions import Period, ts_lit

WEEKS = 12
"""Earlier weeks that a usual range comes from."""

FENCE = 1.5
"""Distances between the quartiles that a usual value may lie outside of them."""

METRICS = ("revenue", "orders", "signups")


def _hourly(rows: DataFrame, ts: str, period: Period, *measures: Column) -> DataFrame:
    """``measures`` of the rows of a period by the hour's number from its start."""
    hours = (F.datediff(F.to_date(ts), F.lit(period.start)) * 24 + F.hour(ts)).alias("hour")
    return rows.where(period.contains(ts)).groupBy(hours).agg(*measures)


def quantile(values: Column, share: float) -> Column:
    """Quantile of ``WEEKS`` sorted values, between neighbours in proportion."""
    place = share * (WEEKS - 1)
    low = F.get(values, F.lit(int(place)))
    return low + (place - int(place)) * (F.get(values, F.lit(int(place) + 1)) - low)


def unusual_hours(spark: SparkSession, lines: DataFrame, members: DataFrame, period: Period) -> DataFrame:
    """(metric, hour_start, value, low, high, excess) of the hours outside their usual range.

    The range is that of the same hour in the ``WEEKS`` weeks before, between
    fences around its quartiles; hours without lines or members count as 0, and
    a value on a fence is usual.  Lines of any payment status count.
    """
    known = Period(period.start - timedelta(weeks=WEEKS), period.end)
    hours = spark.range((known.end - known.start).days * 24).select(F.col("id").cast("int").alias("hour"))
    sales = _hourly(lines, "purchase_ts", known, F.sum("line_total").alias("revenue"), F.count_distinct("order_id").alias("orders"))
    joined = _hourly(members, "join_ts", known, F.count("*").alias("signups"))
    dense = hours.join(F.broadcast(sales), "hour", "left").join(F.broadcast(joined), "hour", "left")
    series = dense.select("hour", F.explode(F.array(*(
        F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias("value")) for m in METRICS))).alias("of")).select("hour", "of.*")
    weeks_before = Window.partitionBy("metric", F.col("hour") % 168).orderBy("hour").rowsBetween(-WEEKS, -1)
    judged = (series.withColumn("usual", F.array_sort(F.collect_list("value").over(weeks_before)))
              .where(F.col("hour") >= WEEKS * 168)
              .withColumn("q1", quantile(F.col("usual"), 0.25)).withColumn("q3", quantile(F.col("usual"), 0.75))
              .withColumn("low", F.col("q1") - FENCE * (F.col("q3") - F.col("q1"))).withColumn("high", F.col("q3") + FENCE * (F.col("q3") - F.col("q1"))))
    excess = F.when(F.col("value") > F.col("high"), F.col("value") - F.col("high")).when(F.col("value") < F.col("low"), F.col("value") - F.col("low"))
    start = ts_lit(known.start) + F.make_dt_interval(hours=F.col("hour"))
    return judged.select("metric", start.alias("hour_start"), "value", "low", "high", excess.alias("excess")).where("excess is not null")
