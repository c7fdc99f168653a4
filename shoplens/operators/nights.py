"""What the shop knew on each night: paid revenue of recent days as every nightly crawl restated it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import date_lit
from shoplens.operators.maintenance import typed_snapshot_rows

MONEY = "decimal(18,2)"


def revenue_by_night(lines: DataFrame, snapshots: DataFrame, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """One row per night and purchase day that it restates: paid revenue and orders after it and before.

    A day stands as the latest earlier night that covers it left it, or else as
    in ``lines``.  ``snapshots`` are raw rows of any number of nights.
    """
    days = F.sequence(F.date_sub("snapshot_date", cfg.restatement_days - 1), F.col("snapshot_date"))
    grid = snapshots.select("snapshot_date").distinct().select("snapshot_date", F.explode(days).alias("purchase_day"))

    def paid(rows: DataFrame, *keys: str) -> DataFrame:
        return (rows.where(F.col("payment_status") == F.lit(cfg.paid_status)).groupBy(*keys)
                .agg(F.sum("line_total").alias("revenue"), F.count_distinct("order_id").alias("orders")))

    listed = paid(typed_snapshot_rows(snapshots)[0], "snapshot_date", "purchase_day")
    first = (paid(lines, "purchase_day").withColumnsRenamed({"revenue": "loaded_revenue", "orders": "loaded_orders"}))
    order, nothing = Window.partitionBy("purchase_day").orderBy("snapshot_date"), F.lit(0)
    is_first = F.row_number().over(order) == 1
    before = lambda name: F.when(is_first, F.coalesce(f"loaded_{name}", nothing)).otherwise(F.lag(F.coalesce(name, nothing)).over(order))
    known = grid.join(listed, ["snapshot_date", "purchase_day"], "left").join(first, "purchase_day", "left")
    return (known.select("snapshot_date", "purchase_day", before("revenue").cast(MONEY).alias("revenue_before"),
                         F.coalesce("revenue", nothing).cast(MONEY).alias("revenue"),
                         before("orders").cast("bigint").alias("orders_before"), F.coalesce("orders", nothing).cast("bigint").alias("orders"))
            .select("snapshot_date", "purchase_day", "revenue_before", "revenue",
                    (F.col("revenue") - F.col("revenue_before")).cast(MONEY).alias("change"), "orders_before", "orders"))


def known_on(history: DataFrame, night: date) -> DataFrame:
    """(purchase_day, snapshot_date, revenue, orders): the restated days as they stood after ``night``.

    ``history`` is :func:`revenue_by_night`; days that no night had covered by
    then are as loaded and don't appear.
    """
    latest = F.max(F.struct("snapshot_date", "revenue", "orders")).alias("latest")
    return (history.where(F.col("snapshot_date") <= date_lit(night)).groupBy("purchase_day").agg(latest)
            .select("purchase_day", "latest.*"))
