"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.work import materialize


def _to_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the least node that is ``a`` or linked with it; no window, so a hub's links can be split."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def _distinct(links: DataFrame) -> DataFrame:
    return links.where(F.col("a") != F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    least of them, until nothing changes; the number of rounds grows with
    the logarithm of the longest chain.  Links with a null end and links of a
    node with itself don't count, so a table without others gives no rows.
    """
    links = links.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(F.col("a").cast("long"), F.col("b").cast("long"))
    now = materialize(_distinct(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    mark = None
    while True:
        found = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if found == mark:
            return (now.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
        mark = found
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _distinct(_to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        small = _to_least(large)
        now = materialize(_distinct(small.select(F.col("b").alias("a"), F.col("least").alias("b"))
                                    .unionByName(small.select("a", F.col("least").alias("b")))))
