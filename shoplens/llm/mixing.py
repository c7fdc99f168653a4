"""Mixing sources to target weights, block by block, with DataFrame functions only.

The words of a source's documents, one after the other, are packed into blocks
of a fixed length.  Every shard of the mix draws how many of its slots go to
each source from a multinomial distribution; a last shard levels out what the
draws of all shards miss.  A source's slots count through its blocks in a
pseudorandom order, once for each pass, and join the blocks by index.
Everything random is a hash of the seed and an index, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.work import materialize

WORD = r"[^\x20\x09-\x0D]+"
SHARD_SLOTS = 1024
"""Slots of a shard, about."""

BUCKET_ROWS = 20_000
"""Documents whose positions one task adds up."""

FACTORS = (2147483647, 2147483629, 2147483587, 2147483579, 2147483563, 2147483549)
"""Large primes for the order of blocks; a source has fewer blocks than the least of them."""


def source_targets(sized: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """(source, source_no, source_size, target) from documents' (source, size).

    Sources in the order of their names' code points, null last, have the
    ``weights`` in turn.  Targets add up to ``share`` times all sizes; none is over
    ``most`` times its source's size, and what is cut there goes to the
    others by weight.  The level at which a weight is served is the largest
    that any number of cut sources gives.
    """
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("source_no", F.row_number().over(by_name) - 1)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), F.col("source_no") % len(weights) + 1))
               .withColumn("limit", F.col("source_size") * most))
    by_need = Window.orderBy(F.col("limit") / F.col("weight"), "source_no")
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = left / F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("level", level)
            .withColumn("target", F.least("limit", F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def _starts(rows: DataFrame, bucket: Column, order: list[str], weight: str, name: str) -> DataFrame:
    """``rows`` with the sum of the ``weight`` of all earlier rows of their ``source_no``, added up bucket by bucket."""
    rows = rows.withColumn("bucket", bucket)
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (rows.groupBy("source_no", "bucket").agg(F.sum(weight).alias("own"))
               .select("source_no", "bucket", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("offset")))
    within = Window.partitionBy("source_no", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.join(offsets, ["source_no", "bucket"])
            .withColumn(name, F.col("offset") + F.coalesce(F.sum(weight).over(within), F.lit(0))).drop("bucket", "offset"))


def _uniform(seed: int, *parts: str) -> Column:
    """A pseudorandom number from 0 to below 1."""
    return F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 52)) / float(1 << 52)


def _slots(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """(shard, source_no, nth): the slots of each source, counted from 0 over all shards.

    Each shard has the whole part of a source's mean number of slots and
    draws the rest, one slot at a time, with the fractions as chances.  Only
    the sources with a slot in every shard come to the driver, of which there
    can't be more than a shard has slots.
    """
    spark = sources.sparkSession
    to_here = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    drawn = (sources.withColumn("mean", F.col("slots") / shards).withColumn("part", F.col("mean") - F.floor("mean"))
             .withColumn("high", F.sum("part").over(to_here)).withColumn("low", F.col("high") - F.col("part")))
    whole, number = drawn.agg(F.sum("part"), F.count("*")).first()
    each_shard = spark.range(shards).withColumnRenamed("id", "shard")
    steady = drawn.where("mean >= 1").select("source_no", F.floor("mean").alias("count")).collect()
    given = F.array(*(F.struct(F.lit(r["source_no"]).alias("source_no"), F.lit(r["count"]).cast("long").alias("count")) for r in steady))
    counts = each_shard.select("shard", F.explode(given).alias("given")).select("given.source_no", "given.count", "shard") if steady else None
    if whole and whole > 1e-9:
        cell = lambda x: F.floor(x * (number / whole))
        draws = (each_shard.select("shard", F.explode(F.sequence(F.lit(1), F.lit(int(-(-whole // 1))))).alias("draw"))
                 .withColumn("at", _uniform(seed, "shard", "draw") * whole).withColumn("cell", cell(F.col("at"))))
        chances = drawn.where("part > 0").select("source_no", "low", "high", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))).alias("cell"))
        extra = draws.join(chances, "cell").where("at >= low and at < high").select("source_no", F.lit(1).cast("long").alias("count"), "shard")
        counts = extra if counts is None else counts.unionByName(extra)
    if counts is None:
        counts = each_shard.limit(0).select(F.lit(0).alias("source_no"), F.lit(0).cast("long").alias("count"), "shard")
    counts = materialize(counts.groupBy("source_no", "shard").agg(F.sum("count").alias("count")))
    ranges = _starts(counts, F.floor(F.col("shard") / BUCKET_ROWS), ["shard"], "count", "first")
    totals = counts.groupBy("source_no").agg(F.sum("count").alias("given"))
    last = (sources.join(totals, "source_no", "left").withColumn("first", F.coalesce("given", F.lit(0)))
            .select("source_no", F.lit(shards).cast("long").alias("shard"), (F.col("slots") - F.col("first")).alias("count"), "first"))
    ranges = (ranges.select("source_no", F.col("shard").cast("long"), "count", "first").unionByName(last)
              .join(sources.select("source_no", "slots"), "source_no").withColumn("end", F.least(F.col("first") + F.col("count"), "slots")))
    return ranges.where("end > first").select("shard", "source_no", F.explode(F.sequence(F.col("first"), F.col("end") - 1)).alias("nth"))


def _permuted(nth: Column, blocks: Column, factor: Column, shift: Column) -> Column:
    """The block of a source's slot ``nth``; products of very large sources need more than 64 bits."""
    wide = lambda c: c.cast("decimal(19,0)")
    return F.pmod((wide(nth % blocks) * wide(F.pmod(factor, blocks)) % blocks).cast("long") + shift, blocks)


def word_count(text: str = "text") -> Column:
    """Number of words in a text; 0 if it is null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def sized_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """(doc_id, source, size, source_no, source_size, target) of ``docs`` (doc_id, source, text), written once.

    Size is the number of words.  Rows with the same doc_id, source and size count once.
    """
    sized = materialize(docs.select(F.col("doc_id").cast("long"), "source", word_count().alias("size")).distinct())
    sources = source_targets(sized, weights, share, most).withColumnRenamed("source", "name")
    return materialize(sized.join(sources, F.col("source").eqNullSafe(F.col("name"))).drop("name"))


def mixture(sized: DataFrame, block_words: int = 64, seed: int = 0) -> DataFrame:
    """The mix of :func:`sized_documents`: (shard, source_no, block, nth_pass, doc_id, size, first_word, words).

    Each row is the part of a document that a slot's block has.  A source's
    slots hold its target to within a block, and no block comes up more
    often than the target's ratio to the source, rounded up.  Documents
    without words have no rows; an empty table gives none.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    sources = materialize(sized.where("source_size > 0").groupBy("source_no").agg(F.first("source_size").alias("source_size"), F.first("target").alias("target"))
                          .withColumn("blocks", blocks).withColumn("slots", F.round(F.col("target") / F.col("source_size") * F.col("blocks")).cast("long")))
    documents, slots = sized.count(), sources.agg(F.sum("slots")).first()[0] or 0
    order = ["doc_id", "size"]
    placed = _starts(sized.where("size > 0"), F.pmod(F.xxhash64("doc_id"), F.lit(documents // BUCKET_ROWS + 1)), order, "size", "start")
    end = F.col("start") + F.col("size")
    spans = (placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))))
             .withColumn("from", F.greatest("start", F.col("block") * block_words))
             .withColumn("to", F.least(end, (F.col("block") + 1) * block_words))
             .select("source_no", "block", "doc_id", "size", (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("words")))
    factor = F.element_at(F.array(*map(F.lit, FACTORS)), (F.pmod(F.xxhash64(F.lit(seed), "source_no"), F.lit(len(FACTORS))) + 1).cast("int")).cast("long")
    shift = F.pmod(F.xxhash64("source_no", F.lit(seed)), F.col("blocks"))
    chosen = (_slots(sources, max(1, -(-slots // SHARD_SLOTS)), seed).join(sources.select("source_no", "blocks"), "source_no")
              .withColumn("block", _permuted(F.col("nth"), F.col("blocks"), factor, shift))
              .select("shard", "source_no", "block", F.floor(F.col("nth") / F.col("blocks")).alias("nth_pass")))
    return chosen.join(spans, ["source_no", "block"])


def mixed_passages(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                   block_words: int = 1024, seed: int = 0) -> DataFrame:
    """The texts of the mix: a row of ``docs`` (doc_id, source, text, ...) for each passage that it takes.

    A passage is an uninterrupted part of a document, the whole of it where all
    its blocks are taken in one pass; ``text`` has its words and the white space
    after them, the other columns stay as they are.  Documents without words
    aren't part of a mix.
    """
    parts = mixture(sized_documents(docs, weights, share, most), block_words, seed)
    key = ["source_no", "doc_id", "size", "nth_pass"]
    end = F.lag(F.col("first_word") + F.col("words")).over(Window.partitionBy(*key).orderBy("first_word"))
    number = F.sum(F.when(F.col("first_word") == F.col("end"), 0).otherwise(1)).over(Window.partitionBy(*key).orderBy("first_word"))
    taken = (parts.withColumn("end", end).withColumn("passage", number).groupBy(*key, "passage")
             .agg(F.min("first_word").alias("first_word"), F.sum("words").alias("words"))
             .groupBy("doc_id", "size").agg(F.collect_list(F.struct("first_word", "words")).alias("passages"))
             .select(F.col("doc_id").alias("_id"), F.col("size").alias("_size"), "passages"))
    words = F.regexp_extract_all("text", F.lit(rf"({WORD}[\x20\x09-\x0D]*)"), F.lit(1))
    piece = F.array_join(F.slice(words, (F.col("_taken.first_word") + 1).cast("int"), F.col("_taken.words").cast("int")), "")
    rows = docs.join(taken, (F.col("doc_id") == F.col("_id")) & (word_count() == F.col("_size"))).withColumn("_taken", F.explode("passages"))
    return rows.withColumn("text", F.when(F.col("_taken.words") == F.col("_size"), F.col("text")).otherwise(piece)).select(*(f"`{c}`" for c in docs.columns))
