"""Distinct paying customers of any period, from small tables by day.

``buyers`` has the exact set of each day's paying members as bitmaps, so a
day is added from its own lines alone.  ``returns`` counts each day's members
by the day on which they had bought before; a member counts in a period with
their first purchase in it, so the period's customers are a sum over its days.
Its size is bounded by the calendar, whatever the number of members.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import Period, date_lit


def _paying(lines: DataFrame, cfg: ShopConfig) -> DataFrame:
    return (lines.where((F.col("payment_status") == F.lit(cfg.paid_status)) & F.col("member_id").isNotNull())
            .select("member_id", F.to_date("purchase_ts").alias("purchase_day")))


def buyers(lines: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """(purchase_day, bucket, members): each day's paying members, one bitmap for every 32,768 successive ids."""
    return (_paying(lines, cfg).groupBy("purchase_day", F.bitmap_bucket_number("member_id").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("member_id")).alias("members")))


def returns(lines: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """(purchase_day, previous_day, customers): each day's paying members by their purchase day before (null: none)."""
    by_day = Window.partitionBy("member_id").orderBy("purchase_day")
    return (_paying(lines, cfg).distinct().withColumn("previous_day", F.lag("purchase_day").over(by_day))
            .groupBy("purchase_day", "previous_day").agg(F.count("*").alias("customers")))


def returns_on(buyers: DataFrame, day: date) -> DataFrame:
    """The rows of :func:`returns` for one day, from the bitmaps of that day and those before.

    Going back in time, the members of ``day`` who are in the union of the days
    passed grow by those whose previous purchase was on the day just reached.
    """
    today = F.col("purchase_day") == date_lit(day)
    back = Window.partitionBy("bucket").orderBy(F.desc("purchase_day"))
    size = lambda members: F.coalesce(F.bitmap_count(members), F.lit(0))
    own = size(F.bitmap_or_agg(F.when(today, F.col("members"))).over(back))
    passed = size(F.bitmap_or_agg(F.when(~today, F.col("members"))).over(back))
    either = size(F.bitmap_or_agg("members").over(back))
    met = (buyers.where(F.col("purchase_day") <= date_lit(day))
           .select("bucket", "purchase_day", own.alias("own"), (own + passed - either).alias("met")))
    new = met.groupBy("bucket").agg((F.max("own") - F.max("met")).alias("customers")).select(F.lit(None).cast("date").alias("previous_day"), "customers")
    again = met.where(~today).select(F.col("purchase_day").alias("previous_day"),
                                                           (F.col("met") - F.coalesce(F.lag("met").over(back), F.lit(0))).alias("customers"))
    return (new.unionByName(again).groupBy("previous_day").agg(F.sum("customers").alias("customers")).where("customers > 0")
            .select(date_lit(day).alias("purchase_day"), "previous_day", "customers"))


def write_days(lines: DataFrame, path: str, last_day: date, cfg: ShopConfig = DEFAULT) -> None:
    """Write both tables for the history through ``last_day`` under the new folder ``path``."""
    known = lines.where(F.to_date("purchase_ts") <= date_lit(last_day))
    for name, table in (("buyers", buyers(known, cfg)), ("returns", returns(known, cfg))):
        table.withColumn("until", date_lit(last_day)).write.partitionBy("until").parquet(f"{path}/{name}")


def add_day(lines: DataFrame, path: str, day: date, cfg: ShopConfig = DEFAULT) -> None:
    """Add the day after the last one to both tables; of ``lines`` only that day's are used.

    Adding the same day again replaces it.
    """
    spark, replace = lines.sparkSession, {"partitionOverwriteMode": "dynamic"}
    fresh = buyers(lines.where(F.to_date("purchase_ts") == date_lit(day)), cfg).withColumn("until", date_lit(day))
    fresh.write.mode("overwrite").options(**replace).partitionBy("until").parquet(f"{path}/buyers")
    counted = returns_on(spark.read.parquet(f"{path}/buyers"), day).withColumn("until", date_lit(day))
    counted.write.mode("overwrite").options(**replace).partitionBy("until").parquet(f"{path}/returns")


def customers_between(buyers: DataFrame, period: Period) -> DataFrame:
    """(customers): the distinct members of one period, from the bitmaps."""
    united = buyers.where(period.contains_day("purchase_day")).groupBy("bucket").agg(F.bitmap_or_agg("members").alias("members"))
    return united.agg(F.coalesce(F.sum(F.bitmap_count("members")), F.lit(0)).alias("customers"))


def customers_any_period(spark: SparkSession, returns: DataFrame, period: Period) -> DataFrame:
    """(first_day, last_day, customers) of every period within ``period``, zeros included."""
    first, last = date_lit(period.start), F.date_sub(date_lit(period.end), 1)
    grid = (spark.range(1).select(F.explode(F.sequence(first, last)).alias("first_day"))
            .select("first_day", F.explode(F.sequence("first_day", last)).alias("last_day")))
    counts_from = F.greatest(first, F.date_add("previous_day", 1)).alias("first_day")
    counted = (returns.where(period.contains_day("purchase_day")).groupBy(counts_from, F.col("purchase_day").alias("last_day"))
               .agg(F.sum("customers").alias("customers")))
    on_last_day = F.sum("customers").over(Window.partitionBy("last_day").orderBy("first_day"))
    through = F.sum("customers").over(Window.partitionBy("first_day").orderBy("last_day"))
    return (grid.join(F.broadcast(counted), ["first_day", "last_day"], "left").withColumn("customers", on_last_day)
            .select("first_day", "last_day", F.coalesce(through, F.lit(0)).alias("customers")))
