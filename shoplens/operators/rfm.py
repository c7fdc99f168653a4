"""RFM segmentation: recency, frequency and monetary value by quartiles.

Each paying member of the period gets three scores from 1 to 4.  With k the
number of the dimension's quartiles (q1, q2, q3) strictly below the
member's value, frequency and monetary score ``1 + k`` and recency scores
``4 - k`` (recent buyers score high).  Scores depend on the value alone, so
tied members always share a score - unlike ``ntile``, which splits ties.
Quartiles are exact (distributed, see :mod:`shoplens.operators.distributed`)
or, for very large member counts, approximate with a bounded rank error.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.config import DEFAULT, ShopConfig
from shoplens.functions import Period, date_lit
from shoplens.operators.distributed import exact_percentiles
from shoplens.operators.orders import latest
from shoplens.operators.spine import densify, spine

MONEY = "decimal(18,2)"
DIMENSIONS = (("recency", "recency_days"), ("frequency", "frequency"), ("monetary", "monetary"))
QUARTILES = (0.25, 0.5, 0.75)


def rfm_base(lines: DataFrame, period: Period, cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Per paying member of the period: last purchase, recency in days, orders, spend, buyer name.

    Recency counts calendar days from the last purchase's date to the day
    after the period, so it is at least 1.
    """
    scoped = period.scope(lines).where((F.col("payment_status") == F.lit(cfg.paid_status))
                                       & F.col("member_id").isNotNull())
    return (scoped.groupBy("member_id")
            .agg(F.max("purchase_ts").alias("last_purchase_ts"),
                 F.count_distinct("order_id").alias("frequency"),
                 F.sum("line_total").cast(MONEY).alias("monetary"),
                 latest("buyer_name").alias("buyer_name"))
            .select("member_id", "last_purchase_ts",
                    F.datediff(date_lit(period.end), F.to_date("last_purchase_ts")).cast("int").alias("recency_days"),
                    "frequency", "monetary", "buyer_name"))


def dimension_values(base: DataFrame) -> DataFrame:
    """(dimension, value double) rows: the three RFM measures of every member, stacked."""
    rows = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(column).cast("double").alias("value"))
                     for name, column in DIMENSIONS])
    return base.select(F.inline(rows))


def rfm_quartiles(base: DataFrame) -> DataFrame:
    """(dimension, min, q1, q2, q3, max) for recency, frequency and monetary; exact, interpolated.

    The three measures are stacked and ranked in one distributed pass.
    """
    values = dimension_values(base)
    pct = exact_percentiles(values, "value", QUARTILES, group="dimension")
    qs = pct.groupBy("dimension").agg(*[F.max(F.when(F.col("p") == p, F.col("percentile"))).alias(f"q{i + 1}")
                                         for i, p in enumerate(QUARTILES)])
    ext = values.groupBy("dimension").agg(F.min("value").alias("min"), F.max("value").alias("max"))
    return ext.join(qs, "dimension").select("dimension", "min", "q1", "q2", "q3", "max")


def rfm_quartiles_approx(base: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles (rank error about n / accuracy); min and max exact.

    ``percentile_approx`` merges per-partition sketches, so memory stays
    bounded however many members there are.  Each quartile is an input value.
    """
    def figures(name: str, column: str) -> Column:
        value = F.col(column).cast("double")
        q = F.percentile_approx(value, list(QUARTILES), accuracy)
        return F.struct(F.lit(name).alias("dimension"), F.min(value).alias("min"),
                        q[0].alias("q1"), q[1].alias("q2"), q[2].alias("q3"), F.max(value).alias("max"))

    return base.agg(F.array(*[figures(name, column) for name, column in DIMENSIONS]).alias("dimensions")).select(F.inline("dimensions"))


def _below(value: Column, prefix: str) -> Column:
    """Number of the dimension's quartiles strictly below ``value``."""
    return sum((F.col(f"{prefix}_q{i}") < value.cast("double")).cast("int") for i in (1, 2, 3))


def rfm_scores(base: DataFrame, quartiles: DataFrame) -> DataFrame:
    """Base rows with r_score, f_score and m_score (1-4).

    The quartile table has three rows; it is pivoted to one row and
    broadcast to every member.
    """
    wide = quartiles.agg(*[
        F.max(F.when(F.col("dimension") == name, F.col(q))).alias(f"{name}_{q}")
        for name, _ in DIMENSIONS for q in ("q1", "q2", "q3")])
    scored = base.crossJoin(F.broadcast(wide))
    return scored.select(
        *base.columns,
        (4 - _below(F.col("recency_days"), "recency")).alias("r_score"),
        (1 + _below(F.col("frequency"), "frequency")).alias("f_score"),
        (1 + _below(F.col("monetary"), "monetary")).alias("m_score"),
    )


def cell_spine(spark: SparkSession) -> DataFrame:
    return spine(spark, [(r, f, m) for r in range(1, 5) for f in range(1, 5) for m in range(1, 5)],
                 "r_score int, f_score int, m_score int")


def rfm_segments(spark: SparkSession, scores: DataFrame) -> DataFrame:
    """Customers, orders and spend of each of the 64 cells; empty cells zero."""
    agg = (scores.groupBy("r_score", "f_score", "m_score")
           .agg(F.count("*").alias("customers"), F.sum("frequency").alias("orders"),
                F.sum("monetary").cast(MONEY).alias("spend")))
    return densify(agg, cell_spine(spark), ["r_score", "f_score", "m_score"],
                   {"customers": 0, "orders": 0, "spend": 0})


def rfm_segment_members(scores: DataFrame, cells: Iterable[tuple[int, int, int]]) -> DataFrame:
    """Members of the chosen (r, f, m) cells with their base values."""
    wanted = None
    for r, f, m in cells:
        cond = (F.col("r_score") == r) & (F.col("f_score") == f) & (F.col("m_score") == m)
        wanted = cond if wanted is None else wanted | cond
    return scores.where(wanted if wanted is not None else F.lit(False)).select(
        "member_id", "buyer_name", "last_purchase_ts", "recency_days", "frequency", "monetary",
        "r_score", "f_score", "m_score")


def rfm_compare(spark: SparkSession, lines: DataFrame, scores: DataFrame, vs_period: Period,
                cfg: ShopConfig = DEFAULT) -> DataFrame:
    """Cell metrics of the main period beside the same members' paid orders and spend in ``vs_period``.

    Membership is fixed by the main period; members are measured in the
    comparison period after aggregating it per member (no line fan-out).
    """
    compare = (vs_period.scope(lines).where((F.col("payment_status") == F.lit(cfg.paid_status))
                                            & F.col("member_id").isNotNull())
               .groupBy("member_id")
               .agg(F.count_distinct("order_id").alias("compare_orders"),
                    F.sum("line_total").alias("compare_spend")))
    joined = scores.join(compare, "member_id", "left")
    agg = (joined.groupBy("r_score", "f_score", "m_score")
           .agg(F.count("*").alias("customers"), F.sum("frequency").alias("orders"),
                F.sum("monetary").cast(MONEY).alias("spend"),
                F.coalesce(F.sum("compare_orders"), F.lit(0)).alias("compare_orders"),
                F.coalesce(F.sum("compare_spend"), F.lit(0)).cast(MONEY).alias("compare_spend")))
    return densify(agg, cell_spine(spark), ["r_score", "f_score", "m_score"],
                   {"customers": 0, "orders": 0, "spend": 0, "compare_orders": 0, "compare_spend": 0}
                   )


def rfm_cells(scores: DataFrame) -> DataFrame:
    """Scores with ``cell`` written as three digits, e.g. '412'."""
    cell = F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string"))
    return scores.select("member_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score",
                         cell.alias("cell"))
