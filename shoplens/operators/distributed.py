"""Global positions, running totals and exact percentiles without a single task.

A window without ``partitionBy`` (``row_number() OVER (ORDER BY ...)``) and
the exact ``percentile`` aggregate both funnel every row through one task.
These helpers do the same work in parallel: the data is range-partitioned
in sort order, each partition numbers or sums its own rows, and the
partition totals (one row per partition, so their size is bounded by the
partition count) are turned into offsets and broadcast back.

The tagged rows are materialized once (a reliable checkpoint in the
cluster's checkpoint folder) before the totals are taken: two plan branches
over the same exchange may be pruned and coalesced differently by adaptive
execution, and partition ids must mean the same rows in both.  The sort
keys must be a total order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.work import materialize

_PID, _LOCAL, _OFFSET = "_part_id", "_part_local", "_part_offset"


def _offsets(per_part: DataFrame, total: str) -> DataFrame:
    """Exclusive running total of ``total`` over partition ids (one row per partition)."""
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(_PID, F.coalesce(F.sum(total).over(w), F.lit(0)).alias(_OFFSET))


def with_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add 1-based global positions in ``order`` (which must be a total order)."""
    tagged = materialize(df.orderBy(*order)
                         .withColumn(_PID, F.spark_partition_id())
                         .withColumn(_LOCAL, F.monotonically_increasing_id() - F.col(_PID).cast("long") * F.lit(1 << 33)))
    counts = tagged.groupBy(_PID).agg(F.count("*").alias("_n"))
    offsets = _offsets(counts, "_n")
    out = tagged.join(F.broadcast(offsets), _PID)
    return out.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL) + 1)).drop(_PID, _LOCAL, _OFFSET)


def with_running_total(df: DataFrame, order: Sequence[str], weight: str, name: str) -> DataFrame:
    """Inclusive running total of ``weight`` in global ``order`` (a total order of columns)."""
    tagged = materialize(df.repartitionByRange(*order).withColumn(_PID, F.spark_partition_id()))
    local_w = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = tagged.withColumn("_local_total", F.sum(weight).over(local_w))
    per_part = tagged.groupBy(_PID).agg(F.sum(weight).alias("_part_total"))
    offsets = _offsets(per_part, "_part_total")
    out = local.join(F.broadcast(offsets), _PID)
    return out.withColumn(name, F.col(_OFFSET) + F.col("_local_total")).drop(_PID, _OFFSET, "_local_total")


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], group: str | None = None) -> DataFrame:
    """Exact percentiles of ``value`` with linear interpolation, per ``group`` if given.

    With the n non-null values of a group sorted as v0..v(n-1), the p-th
    percentile lies at position p(n-1), interpolated between its two
    neighbours.  Values are first collapsed to (group, value, count) rows,
    then ranked with one distributed running count over (group, value); the
    count of earlier groups is subtracted to restart ranks per group.  Only
    the target ranks (groups x probabilities) are broadcast.  Returns
    (group, p, percentile double); the percentile is NULL for an empty group.
    """
    spark = df.sparkSession
    g = F.col(group) if group else F.lit(0)
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(g.alias("_g"), F.col(value).alias("_v")).agg(F.count("*").alias("_c")))
    per_group = counts.groupBy("_g").agg(F.sum("_c").alias("_n"))
    before = Window.orderBy("_g").rowsBetween(Window.unboundedPreceding, -1)
    group_offsets = per_group.select("_g", "_n", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_g_off"))
    ranked = (with_running_total(counts, ["_g", "_v"], "_c", "_cum")
              .join(F.broadcast(group_offsets.select("_g", "_g_off")), "_g")
              .select("_g", "_v", (F.col("_cum") - F.col("_g_off")).alias("_cum_end"), "_c")
              .withColumn("_cum_start", F.col("_cum_end") - F.col("_c") + 1))
    targets = (group_offsets.select("_g", "_n")
               .crossJoin(spark.createDataFrame([(float(p),) for p in probs], "p double"))
               .withColumn("_pos", F.col("p") * (F.col("_n") - 1))
               .withColumn("_lo", F.floor("_pos") + 1)
               .withColumn("_hi", F.ceil("_pos") + 1))

    def value_at(rank_col: str, alias: str) -> DataFrame:
        t = F.broadcast(targets.select(F.col("_g").alias("_tg"), "p", rank_col))
        hit = ranked.join(t, (F.col("_g") == F.col("_tg")) & (F.col(rank_col) >= F.col("_cum_start"))
                          & (F.col(rank_col) <= F.col("_cum_end")))
        return hit.select("_g", "p", F.col("_v").cast("double").alias(alias))

    lo, hi = value_at("_lo", "_v_lo"), value_at("_hi", "_v_hi")
    frac = F.col("_pos") - (F.col("_lo") - 1)
    out = (targets.select("_g", "p", "_pos", "_lo").join(lo, ["_g", "p"], "left").join(hi, ["_g", "p"], "left")
           .select(F.col("_g").alias(group) if group else F.col("_g"), "p",
                   (F.col("_v_lo") + frac * (F.col("_v_hi") - F.col("_v_lo"))).alias("percentile")))
    return out if group else out.drop("_g")
