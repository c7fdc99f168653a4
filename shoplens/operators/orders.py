"""Order-grain views built from order lines.

An order is the group of its lines.  Lines of one order are spread evenly
by ``order_id``, so grouping by order never meets the member skew; the
per-order header (member, buyer, status) is read from the order's latest
line by (purchase_ts, line_seq), which is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig

MONEY = "decimal(18,2)"


def latest(column: str) -> Column:
    """Value of ``column`` on the latest line by (purchase_ts, line_seq)."""
    return F.max_by(F.col(column), F.struct("purchase_ts", "line_seq"))


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: member, time, buyer, payment status, line count and total.

    time is the largest purchase_ts; member, buyer and status come from the
    latest line; total sums every line (gifts, shipping and discounts).
    """
    return (lines.groupBy("order_id")
            .agg(latest("member_id").alias("member_id"),
                 F.max("purchase_ts").alias("purchase_ts"),
                 latest("buyer_name").alias("buyer_name"),
                 latest("payment_status").alias("payment_status"),
                 F.count("*").alias("lines"),
                 F.sum("line_total").cast(MONEY).alias("total"))
            .select("order_id", "member_id", "purchase_ts", "buyer_name", "payment_status", "lines", "total"))



def repeat_buyers(lines: DataFrame, before=None, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Members with at least two distinct paid orders (optionally only lines before a time)."""
    paid = lines.where((F.col("payment_status") == F.lit(cfg.paid_status)) & F.col("member_id").isNotNull())
    if before is not None:
        from shoplens.functions.calendar import before as until
        paid = until(before).scope(paid)
    return (paid.groupBy("member_id").agg(F.count_distinct("order_id").alias("paid_orders"))
            .where(F.col("paid_orders") >= 2))


def not_gift(cfg: ShopConfig = DEFAULT) -> Column:
    """Lines whose unit price is not the gift price (unknown prices are kept)."""
    return F.col("unit_price").isNull() | (F.col("unit_price") != F.lit(cfg.gift_price).cast(MONEY))


def products_bought_together(lines: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """(product_a, product_b, orders, orders_a, orders_b, lift) of every two products of a common paid order.

    Gift, shipping and discount lines don't count.  Pairs are made within an
    order, whose products are few, never within a product's orders.  ``lift`` is
    how much more often than by chance the two are bought together.
    """
    price = F.col("unit_price")
    goods = price.isNull() | ((price > 0) & (price != F.lit(cfg.gift_price).cast(MONEY)) & (price != F.lit(cfg.shipping_price).cast(MONEY)))
    baskets = (lines.where((F.col("payment_status") == F.lit(cfg.paid_status)) & F.col("product").isNotNull() & goods)
               .groupBy("order_id").agg(F.array_sort(F.collect_set("product")).alias("products")))
    single = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("orders"))
    later = F.transform("products", lambda a, i: F.transform(F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = baskets.select(F.explode(F.flatten(later)).alias("pair")).groupBy("pair").agg(F.count("*").alias("orders")).select("pair.*", "orders")
    return (pairs.join(single.select(F.col("product").alias("product_a"), F.col("orders").alias("orders_a")), "product_a")
            .join(single.select(F.col("product").alias("product_b"), F.col("orders").alias("orders_b")), "product_b")
            .crossJoin(F.broadcast(baskets.agg(F.count("*").alias("all"))))
            .select("product_a", "product_b", "orders", "orders_a", "orders_b",
                    (F.col("orders").cast("double") * F.col("all") / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def repeat_buyer_orders(lines: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Non-gift orders (any status and date) of repeat buyers, with their paid-order count.

    Lines are reduced to orders before meeting the repeat-buyer list, and
    the join is one row per member on the list side; a member's orders are
    spread by Spark's adaptive skew-join splitting when one member is hot.
    """
    buyers = repeat_buyers(lines, cfg=cfg)
    per_member_order = (lines.where(F.col("member_id").isNotNull() & not_gift(cfg))
                        .groupBy("order_id", "member_id")
                        .agg(F.max(F.struct("purchase_ts", "line_seq")).alias("last_key"),
                             F.max("purchase_ts").alias("purchase_ts"),
                             F.sum("line_total").alias("total")))
    orders = (per_member_order.join(buyers.select("member_id"), "member_id", "left_semi")
              .groupBy("order_id")
              .agg(F.max_by("member_id", "last_key").alias("member_id"),
                   F.max("purchase_ts").alias("purchase_ts"),
                   F.sum("total").cast(MONEY).alias("total")))
    return orders.join(buyers, "member_id").select("order_id", "member_id", "purchase_ts", "total", "paid_orders")
