"""Consumption analysis: monthly sales metrics, headline totals and rankings.

All metrics of a month come from one aggregation over the paid lines of the
period, so the fact table is scanned and shuffled once for the five monthly
series.  Ratios are rounded half up to two places and are 0 when their
divisor is 0.  "Paid" is the payment status only: a cancelled but paid order
counts.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import Period, brand_of, county_key, ratio
from shoplens.operators.spine import densify, month_spine, spine
from shoplens.work import materialize

MONEY = "decimal(18,2)"


def month_of(ts="purchase_ts") -> Column:
    """First day of the calendar month of a timestamp."""
    return F.trunc(F.to_date(F.col(ts) if isinstance(ts, str) else ts), "month")


def paid_lines(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Lines with payment status exactly 'paid' purchased inside ``period``."""
    return period.scope(lines).where(F.col("payment_status") == F.lit(cfg.paid_status))


def _nonzero() -> Column:
    return F.col("line_total") != 0


def _monthly_measures() -> list[Column]:
    return [
        F.sum("line_total").cast(MONEY).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.when(_nonzero(), F.col("quantity"))).alias("items"),
        F.count_distinct(F.when(_nonzero(), F.col("order_id"))).alias("item_orders"),
        F.count_distinct("member_id").alias("customers"),
    ]


def monthly_consumption(spark: SparkSession, lines: DataFrame, period: Period,
                        cfg: ShopConfig = DEFAULT) -> DataFrame:
    """One row per calendar month of ``period``: the five monthly metrics.

    revenue: summed line totals (shipping and negative lines included);
    orders: distinct orders (guests included); items_per_order: units over
    distinct orders, both over lines with a non-zero total; order_value:
    revenue / orders; revenue_per_customer: revenue / distinct members.
    """
    agg = (paid_lines(lines, period, cfg)
           .groupBy(month_of().alias("month"))
           .agg(*_monthly_measures()))
    dense = densify(agg, month_spine(spark, period.months()), ["month"],
                    {"revenue": 0, "orders": 0, "items": 0, "item_orders": 0, "customers": 0})
    return dense.select(
        "month", "revenue", "orders",
        ratio("items", "item_orders").alias("items_per_order"),
        ratio("revenue", "orders").alias("order_value"),
        ratio("revenue", "customers").alias("revenue_per_customer"),
    )


def consumption_summary(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Headline metrics for the whole period, computed in one global aggregate.

    revenue_per_customer divides by the distinct members of the whole period;
    revenue_per_customer_month by the sum over months of each month's
    distinct members (distinct (month, member) pairs).
    """
    agg = paid_lines(lines, period, cfg).agg(
        F.coalesce(F.sum("line_total"), F.lit(0)).cast(MONEY).alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.coalesce(F.sum(F.when(_nonzero(), F.col("quantity"))), F.lit(0)).alias("items"),
        F.count_distinct(F.when(_nonzero(), F.col("order_id"))).alias("item_orders"),
        F.count_distinct("member_id").alias("customers"),
        F.count_distinct(month_of(), F.col("member_id")).alias("customer_months"),
    )
    return agg.select(
        "revenue", "orders",
        ratio("items", "item_orders").alias("items_per_order"),
        ratio("revenue", "orders").alias("order_value"),
        ratio("revenue", "customers").alias("revenue_per_customer"),
        ratio("revenue", "customer_months").alias("revenue_per_customer_month"),
    )


def brand_monthly_revenue(spark: SparkSession, lines: DataFrame, period: Period,
                          cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Paid revenue and distinct orders per (month, brand); 12 x 4 rows, zeros included.

    The brand is the SKU's first character as stored (case-sensitive); lines
    of other brands are ignored.  An order counts under every brand it holds.
    """
    agg = (paid_lines(lines, period, cfg)
           .withColumn("brand", brand_of("sku"))
           .where(F.col("brand").isin(list(cfg.brands)))
           .groupBy(month_of().alias("month"), "brand")
           .agg(F.sum("line_total").cast(MONEY).alias("revenue"),
                F.count_distinct("order_id").alias("orders")))
    buckets = spine(spark, [(m, b) for m in period.months() for b in cfg.brands], "month date, brand string")
    return densify(agg, buckets, ["month", "brand"], {"revenue": 0, "orders": 0})


def campaign_source() -> Column:
    """A line's campaign source, lower-cased and without outer white space; NULL if there is none."""
    return F.nullif(F.lower(F.regexp_replace(F.col("utm_source"), r"^\s+|\s+$", "")), F.lit(""))


CUBE = ("month", "brand", "source", "county")
"""Dimensions of the sales cube."""


def cube_groups(cells: Column) -> Column:
    """Every row of the cube that at least one of ``cells`` (an array of structs of all dimensions) falls in, once."""
    def projected(kept: tuple[str, ...]) -> Column:
        if kept == CUBE:
            return cells
        return F.array_distinct(F.transform(cells, lambda c: F.struct(*(F.when(F.lit(d in kept), c[d]).alias(d) for d in CUBE))))

    return F.flatten(F.array(*(projected(kept) for n in range(len(CUBE) + 1) for kept in combinations(CUBE, n))))


def distinct_in_cube(sales: DataFrame, key: str, name: str) -> DataFrame:
    """For every row of the cube, how many different values of ``key`` have sales there.

    The cells of each value are gathered first, so the rows of the cube that it counts in are told
    apart without keeping a copy of every value for each of them.  A value has at most as many cells as the cube.
    """
    cells = sales.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*CUBE)).alias("cells"))
    return cells.select(F.explode(cube_groups(F.col("cells"))).alias("at")).groupBy(*(F.col("at")[d].alias(d) for d in CUBE)).agg(F.count("*").alias(name))


def sales_cube(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Paid revenue, orders and customers by month, brand, campaign source and county, with every subtotal.

    A dimension that a row covers as a whole is NULL there; lines without a
    listed brand or county or without a source have the empty text.  Lines are
    first added up by order, since each of the 16 groupings counts orders and
    members anew.
    """
    brand, county = brand_of("sku"), county_key("address")
    listed = F.create_map(*(F.lit(v) for name in cfg.counties for v in (name.replace("臺", "台"), name)))
    empty = F.lit("")
    sales = materialize(paid_lines(lines, period, cfg)
                        .groupBy(month_of().alias("month"), F.when(brand.isin(list(cfg.brands)), brand).otherwise(empty).alias("brand"),
                                 F.coalesce(campaign_source(), empty).alias("source"), F.coalesce(F.try_element_at(listed, county), empty).alias("county"),
                                 "order_id", "member_id")
                        .agg(F.sum("line_total").alias("revenue")))
    revenue = sales.groupBy(*CUBE).agg(F.sum("revenue").alias("revenue")).cube(*CUBE).agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    counts = [distinct_in_cube(sales, "order_id", "orders"), distinct_in_cube(sales, "member_id", "customers")]
    number = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    return (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), counts, revenue)
            .groupBy(*CUBE).agg(F.sum("revenue").cast(MONEY).alias("revenue"), number("orders"), number("customers")))


def source_monthly_revenue(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Paid revenue and distinct orders per (month, campaign source).

    Sources are compared lower-cased with outer white space removed, so
    'Google ' and 'google' are one source; lines without a source are
    grouped under NULL.  Only (month, source) pairs with lines appear.
    """
    return (paid_lines(lines, period, cfg)
            .groupBy(month_of().alias("month"), campaign_source().alias("utm_source"))
            .agg(F.sum("line_total").cast(MONEY).alias("revenue"),
                 F.count_distinct("order_id").alias("orders")))


# --- Rankings -------------------------------------------------------------------------------

def latest_value(column: str) -> Column:
    """The value of ``column`` on the latest line by (purchase_ts, line_seq)."""
    return F.max_by(F.col(column), F.struct("purchase_ts", "line_seq"))


def ranking_lines(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT,
                  exclude_prices: tuple = ()) -> DataFrame:
    """Paid member lines of the period, minus lines at the excluded unit prices (NULL kept)."""
    scoped = paid_lines(lines, period, cfg).where(F.col("member_id").isNotNull())
    if exclude_prices:
        scoped = scoped.where(F.col("unit_price").isNull()
                              | ~F.col("unit_price").isin([F.lit(p).cast(MONEY) for p in exclude_prices]))
    return scoped


def top_k(per_member: DataFrame, measure: str, k: int) -> DataFrame:
    """Top ``k`` members by ``measure`` descending, ties by member id; rank from 1.

    The limit is planned as a per-partition top-k followed by a final merge
    (TakeOrderedAndProject), so no full sort of the member table happens.
    """
    top = per_member.orderBy(F.col(measure).desc(), F.col("member_id").asc()).limit(k)
    w = Window.orderBy(F.col(measure).desc(), F.col("member_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "member_id", "buyer_name", measure)


def top_by_spend(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT, k: int | None = None) -> DataFrame:
    """Members with the highest paid spend, shipping lines excluded."""
    per_member = (ranking_lines(lines, period, cfg, (cfg.shipping_price,))
                  .groupBy("member_id")
                  .agg(F.sum("line_total").cast(MONEY).alias("spend"), latest_value("buyer_name").alias("buyer_name")))
    return top_k(per_member, "spend", k or cfg.ranking_size)


def top_by_orders(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT, k: int | None = None) -> DataFrame:
    """Members with the most distinct paid orders; no price excluded."""
    per_member = (ranking_lines(lines, period, cfg)
                  .groupBy("member_id")
                  .agg(F.count_distinct("order_id").alias("orders"), latest_value("buyer_name").alias("buyer_name")))
    return top_k(per_member, "orders", k or cfg.ranking_size)


def top_by_items_per_order(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT,
                           k: int | None = None, exclude_prices: tuple | None = None) -> DataFrame:
    """Members with the most units per paid order, gift and shipping lines excluded.

    ``exclude_prices=()`` keeps every line.
    """
    prices = (cfg.gift_price, cfg.shipping_price) if exclude_prices is None else exclude_prices
    per_member = (ranking_lines(lines, period, cfg, prices)
                  .groupBy("member_id")
                  .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("items"),
                       F.count_distinct("order_id").alias("orders"),
                       latest_value("buyer_name").alias("buyer_name"))
                  .withColumn("items_per_order", ratio("items", "orders")))
    return top_k(per_member, "items_per_order", k or cfg.ranking_size)


def top_by_order_value(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT, k: int | None = None) -> DataFrame:
    """Members with the highest spend per paid order, shipping lines excluded."""
    per_member = (ranking_lines(lines, period, cfg, (cfg.shipping_price,))
                  .groupBy("member_id")
                  .agg(F.sum("line_total").alias("spend"),
                       F.count_distinct("order_id").alias("orders"),
                       latest_value("buyer_name").alias("buyer_name"))
                  .withColumn("order_value", ratio("spend", "orders")))
    return top_k(per_member, "order_value", k or cfg.ranking_size)
