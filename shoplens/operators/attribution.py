"""Credit of campaign sources for sales: what share would be lost without each of them.

The sources of a member's successive orders form paths that end in a sale with
a paid order, or are lost.  Steps between sources make an absorbing Markov
chain, whose matrix has one row for each source, a marketing vocabulary.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import Period
from shoplens.operators.consumption import MONEY, campaign_source
from shoplens.operators.orders import latest, order_totals
from shoplens.work import materialize


def sourced_orders(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Members' orders of a period: order_id, member_id, purchase_ts, total, source ('' for none) and whether paid."""
    sources = lines.withColumn("source", F.coalesce(campaign_source(), F.lit(""))).groupBy("order_id").agg(latest("source").alias("source"))
    orders = order_totals(lines).where(F.col("member_id").isNotNull() & period.contains("purchase_ts"))
    return orders.join(sources, "order_id").select(
        "order_id", "member_id", "purchase_ts", "total", "source", F.coalesce(F.col("payment_status") == F.lit(cfg.paid_status), F.lit(False)).alias("paid"))


def steps(orders: DataFrame) -> DataFrame:
    """(from_source, to_source, sale, steps): how often each step was taken.

    Without ``from_source`` a path starts; without ``to_source`` it ends, in a
    sale or not.  The order before is looked up within the day, and from day to
    day, so a member with very many orders isn't one task's work.
    """
    own = F.struct("source", "paid")
    place = F.struct("purchase_ts", "order_id")
    in_day, by_day = Window.partitionBy("member_id", "day").orderBy("purchase_ts", "order_id"), Window.partitionBy("member_id").orderBy("day")
    dated = orders.withColumn("day", F.to_date("purchase_ts"))
    days = (dated.groupBy("member_id", "day").agg(F.max_by(own, place).alias("last"))
            .select("member_id", "day", F.lag("last").over(by_day).alias("day_before"), F.lead("day").over(by_day).isNull().alias("last_day")))
    placed = (dated.withColumn("before", F.lag(own).over(in_day)).withColumn("ends_day", F.lead("order_id").over(in_day).isNull())
              .join(days, ["member_id", "day"]))
    before = F.coalesce("before", "day_before")
    came_from = F.when(~before["paid"], before["source"])
    taken = F.array(F.struct(came_from.alias("from_source"), F.col("source").alias("to_source"), F.lit(False).alias("sale")),
                    F.when(F.col("paid") | (F.col("last_day") & F.col("ends_day")),
                           F.struct(F.col("source").alias("from_source"), F.lit(None).cast("string").alias("to_source"), F.col("paid").alias("sale"))))
    return (placed.select(F.explode(F.array_compact(taken)).alias("step")).groupBy("step.from_source", "step.to_source", "step.sale")
            .agg(F.count("*").alias("steps")))


def removal_effects(counts: list[tuple[str | None, str | None, bool, int]]) -> dict[str, float | None]:
    """For each source, the share of sales lost if every path that reaches it were lost (None without any sale)."""
    names = sorted({to for _, to, _, _ in counts if to is not None})
    place = {name: i for i, name in enumerate(names)}
    start, sale, between = np.zeros(len(names)), np.zeros(len(names)), np.zeros((len(names), len(names)))
    for origin, to, sold, n in counts:
        if origin is None:
            start[place[to]] += n
        elif to is not None:
            between[place[origin], place[to]] += n
        elif sold:
            sale[place[origin]] += n
    leaving = between.sum(axis=1) + np.array([sum(n for o, to, _, n in counts if o == name and to is None) for name in names])
    visits = np.linalg.inv(np.eye(len(names)) - between / leaving[:, None])
    reaches_sale = visits @ (sale / leaving)
    start = start / max(start.sum(), 1)
    through = (start @ visits) / np.diag(visits) * reaches_sale
    whole = start @ reaches_sale
    return {name: float(through[i] / whole) if whole > 0 else None for name, i in place.items()}


def source_credit(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """(source, orders, revenue, removal_effect, credit): paid orders of each source, and its share of all revenue.

    The credits add up to the revenue of all sources and are in proportion to
    the removal effects; both are NULL without any sale.
    """
    orders = materialize(sourced_orders(lines, period, cfg))
    effects = removal_effects([tuple(r) for r in steps(orders).collect()])
    whole = sum(e or 0 for e in effects.values())
    shares = orders.sparkSession.createDataFrame([(s, e, e / whole if whole else None) for s, e in effects.items()], "source string, removal_effect double, share double")
    figures = orders.groupBy("source").agg(F.count_if("paid").alias("orders"), F.coalesce(F.sum(F.when(F.col("paid"), F.col("total"))), F.lit(0)).cast(MONEY).alias("revenue"))
    revenue = figures.agg(F.sum("revenue").cast("double").alias("all_revenue"))
    return (figures.join(F.broadcast(shares), "source").crossJoin(F.broadcast(revenue))
            .select("source", "orders", "revenue", "removal_effect", (F.col("share") * F.col("all_revenue")).alias("credit")))
