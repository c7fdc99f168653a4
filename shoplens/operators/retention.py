"""New versus returning customers.

A customer is "returning" when they have any line (any payment status or
price) before the period starts, and "new" otherwise.  The label is fixed at
the period's start, so a new customer's second order inside the period is
still new.  Prior history is reduced to distinct member ids before the join,
so earlier lines can never multiply an order's total.

The views count or add up labelled orders.  They make them from the lines, or
take them as ``orders`` where several views share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import Period, before, date_lit, percent, yesterday
from shoplens.operators.consumption import month_of
from shoplens.operators.orders import latest, repeat_buyers
from shoplens.operators.spine import densify, spine

MONEY = "decimal(18,2)"
LABELS = ("new", "returning")


def period_orders(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Paid member orders of the period: member from the latest line, time, total."""
    return (period.scope(lines)
            .where((F.col("payment_status") == F.lit(cfg.paid_status)) & F.col("member_id").isNotNull())
            .groupBy("order_id")
            .agg(latest("member_id").alias("member_id"),
                 F.max("purchase_ts").alias("purchase_ts"),
                 F.sum("line_total").cast(MONEY).alias("total")))


def prior_customers(lines: DataFrame, period: Period) -> DataFrame:
    """Distinct members with any line before the period starts."""
    return (before(period.start).scope(lines).where(F.col("member_id").isNotNull())
            .select("member_id").distinct())


def labelled_orders(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Period orders with ``label`` 'new' or 'returning'."""
    prior = prior_customers(lines, period).withColumn("_prior", F.lit(True))
    return (period_orders(lines, period, cfg).join(prior, "member_id", "left")
            .withColumn("label", F.when(F.col("_prior"), F.lit("returning")).otherwise(F.lit("new")))
            .select("order_id", "member_id", "purchase_ts", "total", "label"))


def returning_orders(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    orders = period_orders(lines, period, cfg)
    return orders.join(prior_customers(lines, period), "member_id", "left_semi").select(
        "order_id", "member_id", "purchase_ts", "total")


def new_customer_orders(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    orders = period_orders(lines, period, cfg)
    return orders.join(prior_customers(lines, period), "member_id", "left_anti").select(
        "order_id", "member_id", "purchase_ts", "total")


def new_returning_counts(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT, orders: DataFrame | None = None) -> DataFrame:
    """Distinct new, returning and total customers (new + returning = total)."""
    return (orders or labelled_orders(lines, period, cfg)).agg(
        F.count_distinct(F.when(F.col("label") == "new", F.col("member_id"))).alias("new_customers"),
        F.count_distinct(F.when(F.col("label") == "returning", F.col("member_id"))).alias("returning_customers"),
        F.count_distinct("member_id").alias("total_customers"))


def return_rate(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT, orders: DataFrame | None = None) -> DataFrame:
    """Returning customers over members with two or more paid orders before the period's end, in %.

    The numerator is not a subset of the denominator, so the rate can pass 100.
    """
    returning = new_returning_counts(lines, period, cfg, orders).select("returning_customers")
    buyers = repeat_buyers(lines, before=period.end, cfg=cfg).agg(F.count("*").alias("repeat_buyers"))
    return returning.crossJoin(buyers).select(
        "returning_customers", "repeat_buyers",
        percent("returning_customers", "repeat_buyers").alias("return_rate_pct"))


def new_returning_monthly(spark: SparkSession, lines: DataFrame, period: Period,
                          cfg: ShopConfig = DEFAULT, orders: DataFrame | None = None) -> DataFrame:
    """(month, label, revenue, orders) for every month of the period and both labels; zeros included.

    Months are keyed by year and month, so the same month of two years stays apart.
    """
    agg = ((orders or labelled_orders(lines, period, cfg))
           .groupBy(month_of().alias("month"), "label")
           .agg(F.sum("total").cast(MONEY).alias("revenue"), F.count("*").alias("orders")))
    buckets = spine(spark, [(m, lab) for m in period.months() for lab in LABELS], "month date, label string")
    return densify(agg, buckets, ["month", "label"], {"revenue": 0, "orders": 0})


def cohort_retention(lines: DataFrame, today, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Customers and revenue of each monthly cohort, for every month from its own through yesterday's.

    A member's cohort is the month of their first paid line before ``today``.
    Lines are first summed per member and month, so a reseller's many lines
    are added up before the shuffle; what a cohort gathers is one entry per
    calendar month.
    """
    paid = before(today).scope(lines).where((F.col("payment_status") == F.lit(cfg.paid_status)) & F.col("member_id").isNotNull())
    monthly = paid.groupBy("member_id", month_of().alias("month")).agg(F.sum("line_total").alias("spent"))
    active = (monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("member_id")))
              .groupBy("cohort", "month").agg(F.count("*").alias("customers"), F.sum("spent").cast(MONEY).alias("revenue")))
    cohorts = active.groupBy("cohort").agg(
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("customers", "revenue")))).alias("by_month"))
    last = date_lit(yesterday(today).replace(day=1))
    months = F.posexplode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("months_since", "month")
    size, found = F.col("by_month")[F.col("cohort")]["customers"], F.try_element_at("by_month", F.col("month"))
    customers = F.coalesce(found["customers"], F.lit(0).cast("bigint"))
    return cohorts.select("cohort", "by_month", months).select(
        "cohort", "months_since", size.alias("cohort_size"), customers.alias("customers"),
        F.coalesce(found["revenue"], F.lit(0).cast(MONEY)).alias("revenue"),
        percent(customers, size).alias("retention_pct"))


def new_returning_share(spark: SparkSession, lines: DataFrame, period: Period,
                        cfg: ShopConfig = DEFAULT, orders: DataFrame | None = None) -> DataFrame:
    """Revenue and orders per label with their percentage of both labels together."""
    agg = ((orders or labelled_orders(lines, period, cfg)).groupBy("label")
           .agg(F.sum("total").cast(MONEY).alias("revenue"), F.count("*").alias("orders")))
    dense = densify(agg, spine(spark, [(lab,) for lab in LABELS], "label string"), ["label"],
                    {"revenue": 0, "orders": 0})
    both = Window.partitionBy(F.lit(1))
    return dense.select(
        "label", "revenue", "orders",
        percent("revenue", F.sum("revenue").over(both)).alias("revenue_pct"),
        percent("orders", F.sum("orders").over(both)).alias("orders_pct"),
    )
