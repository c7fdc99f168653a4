"""Daily overview: yesterday and the day before, hour by hour.

All payment statuses count here.  The fact table is filtered to the two
days first (a literal range on ``purchase_ts``, or a ``purchase_day``
partition filter on the loaded table), so the aggregation and the dense
48-row spine work on a tiny slice whatever the store's size.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import (
    Period,
    date_lit,
    format_change,
    format_money,
    last_days,
    ratio,
    yesterday,
)
from shoplens.operators.spine import day_hour_spine, densify, spine

MONEY = "decimal(18,2)"


def overview_days(today) -> Period:
    """Yesterday and the day before."""
    return last_days(today, 2)


def hourly_sales(spark: SparkSession, lines: DataFrame, today) -> DataFrame:
    """(day, hour, revenue, orders, order_value) for the 48 hours; empty hours zero.

    An order whose lines carry different times counts in each hour it appears in.
    """
    period = overview_days(today)
    agg = (period.scope(lines)
           .groupBy(F.to_date("purchase_ts").alias("day"), F.hour("purchase_ts").alias("hour"))
           .agg(F.sum("line_total").cast(MONEY).alias("revenue"),
                F.count_distinct("order_id").alias("orders")))
    dense = densify(agg, day_hour_spine(spark, period.day_list()), ["day", "hour"],
                    {"revenue": 0, "orders": 0})
    return dense.withColumn("order_value", ratio("revenue", "orders"))


def hourly_signups(spark: SparkSession, members: DataFrame, today) -> DataFrame:
    """(day, hour, signups) for the 48 hours: members whose join time falls in the hour."""
    period = overview_days(today)
    agg = (members.where(period.contains("join_ts"))
           .groupBy(F.to_date("join_ts").alias("day"), F.hour("join_ts").alias("hour"))
           .agg(F.count("*").alias("signups")))
    return densify(agg, day_hour_spine(spark, period.day_list()), ["day", "hour"], {"signups": 0})


def daily_overview(spark: SparkSession, lines: DataFrame, members: DataFrame, today) -> DataFrame:
    """The 48 hourly rows: revenue, orders, order value and sign-ups."""
    sales = hourly_sales(spark, lines, today)
    signups = hourly_signups(spark, members, today)
    return (sales.join(signups, ["day", "hour"])
            .select("day", "hour", "revenue", "orders", "order_value", "signups"))


def _day_totals(spark: SparkSession, lines: DataFrame, members: DataFrame, today) -> DataFrame:
    """One row with each of the two days' revenue, orders and sign-ups."""
    period = overview_days(today)
    before, last = period.day_list()

    def on(day, c: Column) -> Column:
        return F.when(F.to_date(F.col("purchase_ts")) == date_lit(day), c)

    sales = period.scope(lines).agg(
        F.coalesce(F.sum(on(before, F.col("line_total"))), F.lit(0)).cast(MONEY).alias("revenue_b"),
        F.coalesce(F.sum(on(last, F.col("line_total"))), F.lit(0)).cast(MONEY).alias("revenue_y"),
        F.count_distinct(on(before, F.col("order_id"))).alias("orders_b"),
        F.count_distinct(on(last, F.col("order_id"))).alias("orders_y"),
    )
    joined = members.where(period.contains("join_ts")).agg(
        F.count(F.when(F.to_date("join_ts") == date_lit(before), 1)).alias("signups_b"),
        F.count(F.when(F.to_date("join_ts") == date_lit(last), 1)).alias("signups_y"),
    )
    return sales.crossJoin(joined)


def day_over_day(spark: SparkSession, lines: DataFrame, members: DataFrame, today) -> DataFrame:
    """Four rows (revenue, orders, order_value, signups): both days and the % change.

    The change is computed on unrounded values and is NULL without a
    baseline; every value is rounded half up to 2 places only at the end.
    """
    def metric(name: str, total: str, per: str | None = None) -> Column:
        count = {day: F.col(f"{per}_{day}") if per else F.lit(1) for day in ("b", "y")}
        n = {day: F.when(count[day] == 0, F.lit(0)).otherwise(F.col(f"{total}_{day}")) for day in count}
        d = {day: F.greatest(count[day], F.lit(1)) for day in count}
        return F.struct(
            F.lit(name).alias("metric"),
            ratio(n["b"], d["b"]).alias("day_before"),
            ratio(n["y"], d["y"]).alias("yesterday"),
            ratio((n["y"] * d["b"] - n["b"] * d["y"]) * 100, n["b"] * d["y"], on_zero=None).alias("change_pct"),
        )

    rows = F.array(metric("revenue", "revenue"), metric("orders", "orders"),
                   metric("order_value", "revenue", "orders"), metric("signups", "signups"))
    return _day_totals(spark, lines, members, today).select(F.inline(rows))


def signups_by_channel(spark: SparkSession, members: DataFrame, today, days: int = 15,
                       cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Daily sign-ups of the three channels (matched exactly) over ``days`` days ending yesterday."""
    period = last_days(today, days)
    agg = (members.where(period.contains("join_ts") & F.col("channel").isin(list(cfg.channels)))
           .groupBy(F.to_date("join_ts").alias("day"), "channel")
           .agg(F.count("*").alias("signups")))
    buckets = spine(spark, [(d, c) for d in period.day_list() for c in cfg.channels], "day date, channel string")
    return densify(agg, buckets, ["day", "channel"], {"signups": 0})


def series_peaks(overview: DataFrame, channel_signups: DataFrame) -> DataFrame:
    """Largest value of each hourly series and of the daily channel counts (numeric maxima)."""
    hourly = overview.agg(
        F.max("revenue").alias("peak_revenue"),
        F.max("orders").alias("peak_orders"),
        F.max("order_value").alias("peak_order_value"),
        F.max("signups").alias("peak_signups"),
    )
    return hourly.crossJoin(channel_signups.agg(F.max("signups").alias("peak_channel_signups")))


def hourly_comparison(overview: DataFrame, today) -> DataFrame:
    """Hour by hour: each metric on the day before and yesterday, and their midpoint."""
    last = yesterday(today)
    before = last - timedelta(days=1)

    def pick(day, c):
        return F.max(F.when(F.col("day") == date_lit(day), F.col(c)))

    wide = overview.groupBy("hour").agg(
        pick(before, "revenue").alias("revenue_before"), pick(last, "revenue").alias("revenue_yesterday"),
        pick(before, "orders").alias("orders_before"), pick(last, "orders").alias("orders_yesterday"),
        pick(before, "signups").alias("signups_before"), pick(last, "signups").alias("signups_yesterday"),
    )

    def mid(a, b) -> Column:
        return ((F.col(a).cast("decimal(20,2)") + F.col(b).cast("decimal(20,2)")) / 2).cast(MONEY)

    return wide.select(
        "hour", "revenue_before", "revenue_yesterday", mid("revenue_before", "revenue_yesterday").alias("revenue_mid"),
        "orders_before", "orders_yesterday", mid("orders_before", "orders_yesterday").alias("orders_mid"),
        "signups_before", "signups_yesterday", mid("signups_before", "signups_yesterday").alias("signups_mid"),
    )


def formatted_headlines(changes: DataFrame) -> DataFrame:
    """Display text: '$1200.50' for money, whole numbers for counts, '+12.50%' for changes."""
    money = F.col("metric").isin("revenue", "order_value")
    text = F.when(money, format_money("yesterday")).otherwise(F.col("yesterday").cast("bigint").cast("string"))
    return changes.select("metric", text.alias("yesterday_text"), format_change("change_pct").alias("change_text"))
