"""A search index of product names and order ids, so that order searches read only lines that can match.

A piece is any two successive characters of a field.  The index lists the
lines of every piece, and keeps the lines themselves in blocks of load numbers.
A search takes the lines that have all pieces of its text, reads only their
blocks, and checks each of them as a search without the index does.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shoplens.operators.search import OrderCriteria
from shoplens.work import materialize

PIECE = 2
LIST_LINES = 1 << 16
"""Load numbers that one stored list of a piece's lines covers; it bounds the lists of common pieces."""

BLOCK_LINES = 1 << 20
"""Load numbers of one block of stored lines."""


def _block(size: int) -> Column:
    return F.floor(F.col("line_seq") / size).cast("long")


def in_blocks(lines: DataFrame) -> DataFrame:
    """The lines with the number of the ``block`` in which the index stores them."""
    return lines.withColumn("block", _block(BLOCK_LINES))


def pieces(text: Column) -> Column:
    """The different pieces of a text; none if it is NULL or shorter than a piece."""
    starts = F.sequence(F.lit(1), F.char_length(text) - (PIECE - 1))
    return F.when(F.char_length(text) >= PIECE, F.array_distinct(F.transform(starts, lambda i: text.substr(i, F.lit(PIECE)))))


def posting_lists(lines: DataFrame) -> DataFrame:
    """(field, piece, part, line_seqs): the lines of every piece, in lists of bounded length."""
    fields = {"product": F.lower("product"), "order_id": F.col("order_id").cast("string")}
    found = F.explode(F.array(*(F.struct(F.lit(name).alias("field"), pieces(text).alias("pieces")) for name, text in fields.items())))
    return (lines.select("line_seq", found.alias("of")).select("line_seq", "of.field", F.explode("of.pieces").alias("piece"))
            .groupBy("field", "piece", _block(LIST_LINES).alias("part")).agg(F.sort_array(F.collect_list("line_seq")).alias("line_seqs")))


def write_index(lines: DataFrame, path: str, load: int = 0, in_order: bool = False) -> None:
    """Add the lines of one load to the index in the folder ``path``; other loads aren't read.

    Writing the same load again replaces it.  A line belongs to one load only.
    Lines that are sorted by ``block`` (of :func:`in_blocks`) and ``line_seq`` already (``in_order``) are written
    as they come; a task then needn't hold its lines to sort them once more.
    """
    def write(table: DataFrame, name: str, folder: str, order: str) -> None:
        (table.withColumn("load", F.lit(load)).sortWithinPartitions(folder, order).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("load", folder).parquet(f"{path}/{name}"))

    written, blocks = Observation(), F.collect_set("block").alias("blocks")  # one number for a million lines
    placed = lines if in_order else in_blocks(lines)
    write((placed if in_order else placed.repartitionByRange("block", "line_seq")).observe(written, blocks), "lines", "block", "line_seq")
    # The lists come from the stored lines, so that the lines are made only once.
    stored = lines.sparkSession.read.schema(placed.withColumn("load", F.lit(load)).schema).parquet(f"{path}/lines")
    stored = stored.where((F.col("load") == load) & F.col("block").isin(list(written.get["blocks"])))
    write(posting_lists(stored).repartitionByRange("field", "piece", "part"), "lists", "field", "piece")


def indexed_lines(spark: SparkSession, path: str, criteria: OrderCriteria) -> DataFrame:
    """The stored lines that have all pieces of the criteria's product and order id; search among these.

    Texts shorter than a piece don't narrow anything down.
    """
    texts = {"product": (criteria.product or "").lower(), "order_id": criteria.order_id or ""}
    wanted = {field: sorted({text[i:i + PIECE] for i in range(len(text) - PIECE + 1)}) for field, text in texts.items()}
    lines = spark.read.parquet(f"{path}/lines")
    if not any(wanted.values()):
        return lines.drop("block", "load")
    listed = reduce(or_, ((F.col("field") == field) & F.col("piece").isin(found) for field, found in wanted.items() if found))
    hits = materialize(spark.read.parquet(f"{path}/lists").where(listed).select(F.explode("line_seqs").alias("line_seq"))
                       .groupBy("line_seq").count().where(F.col("count") == sum(map(len, wanted.values()))).select("line_seq"))
    blocks = [r[0] for r in hits.select(_block(BLOCK_LINES)).distinct().collect()]  # one number for a million lines
    return lines.where(F.col("block").isin(blocks)).join(hits, "line_seq", "left_semi").drop("block", "load")


def index_summary(spark: SparkSession, path: str) -> DataFrame:
    """(field, piece, lines, first_line_seq, last_line_seq) of every piece in the index."""
    return (spark.read.parquet(f"{path}/lists").groupBy("field", "piece")
            .agg(F.sum(F.size("line_seqs")).alias("lines"), F.min(F.array_min("line_seqs")).alias("first_line_seq"),
                 F.max(F.array_max("line_seqs")).alias("last_line_seq")))
