"""Quartiles of the paid order value of any period, from one small mergeable sketch for each day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import Period
from shoplens.operators.consumption import paid_lines

SKETCH_SIZE = 2000
"""Values that a sketch keeps at each level; ranks are then right within about a quarter of a percent."""


def order_value_days(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """(day, orders, order_values): each day's paid orders and the sketch of their values.

    An order's value is the sum of its paid lines in the period, its day that of
    the latest of these.
    """
    orders = (paid_lines(lines, period, cfg).groupBy("order_id")
              .agg(F.to_date(F.max("purchase_ts")).alias("day"), F.sum("line_total").cast("double").alias("total")))
    return orders.groupBy("day").agg(F.count("*").alias("orders"), F.kll_sketch_agg_double("total", SKETCH_SIZE).alias("order_values"))


def order_value_quartiles(spark: SparkSession, days: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """(first_day, last_day, orders, min, q1, median, q3, max) of every period, from the days' sketches.

    Each figure is the value of an order; minimum and maximum are exact.
    Periods without orders have 0 orders and no values.
    """
    asked = spark.createDataFrame([(p.start, p.day_list()[-1]) for p in periods], "first_day date, last_day date")
    inside = F.col("day").between(F.col("first_day"), F.col("last_day"))
    merged = (days.join(F.broadcast(asked), inside).groupBy("first_day", "last_day")
              .agg(F.sum("orders").alias("orders"), F.kll_merge_agg_double("order_values", SKETCH_SIZE).alias("order_values")))
    shares = {"min": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max": 1.0}
    return (asked.join(F.broadcast(merged), ["first_day", "last_day"], "left")
            .select("first_day", "last_day", F.coalesce("orders", F.lit(0)).alias("orders"),
                    *(F.kll_sketch_get_quantile_double("order_values", F.lit(share)).alias(name) for name, share in shares.items())))
