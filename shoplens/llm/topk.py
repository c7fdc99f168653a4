"""Exact search: for each query vector the candidates with the largest inner products.

Queries are dealt into tiles and candidates into shards; every pair of a
tile and a shard is one matrix product in one task, which passes on only each
query's best few.  Merging these lists in two steps leaves the best of all.
Tiles and shards have a fixed size, so larger tables make more of them, not
larger ones, and no side is ever held or broadcast whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 2048
"""Query vectors in a tile, about."""

SHARD = 8192
"""Candidate vectors in a shard, about."""

AT_ONCE = 256
"""Queries whose products a task holds at once."""

EXACT = 1 << 53


def _best(queries: tuple[np.ndarray, np.ndarray], candidates: tuple[np.ndarray, np.ndarray], k: int) -> list[np.ndarray]:
    """Query id, candidate id and score of each query's ``k`` best candidates, ties to the smaller id."""
    (query_ids, asked), (ids, vectors) = queries, candidates
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    bound = float(np.abs(asked).astype(np.float64).max(initial=0)) * float(np.abs(vectors).astype(np.float64).max(initial=0)) * max(1, vectors.shape[1])
    if bound < EXACT:
        asked, vectors = asked.astype(np.float64), vectors.astype(np.float64)
    found = []
    for i in range(0, len(asked), AT_ONCE):
        scores = (asked[i:i + AT_ONCE] @ vectors.T).astype(np.int64)
        own = query_ids[i:i + AT_ONCE, None] == ids
        if len(ids) > k + 1:
            kth = len(ids) - k
            least = np.partition(np.where(own, np.iinfo(np.int64).min, scores), kth, 1)[:, kth]
            row, column = np.nonzero((scores >= least[:, None]) & ~own)
        else:
            row, column = np.nonzero(~own)
        score = scores[row, column]
        order = np.lexsort((column, ~score, row))
        row, column, score = row[order], column[order], score[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(np.stack([query_ids[i + row[first]], ids[column[first]], score[first]]))
    return list(np.concatenate(found, 1)) if found else [np.zeros(0, np.int64)] * 3


def _product(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def numbers(side: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        vectors = side["vector"].combine_chunks()
        return side["id"].to_numpy(), vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(side), -1)

    def product(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(queries) or not len(candidates):
            found = [np.zeros(0, np.int64)] * 3
        else:
            found = _best(numbers(queries), numbers(candidates), k)
        shard = candidates["shard"][0].as_py() if len(candidates) else 0
        return pa.table([*map(pa.array, found), pa.array(np.full(len(found[0]), shard, np.int32))], ["query_id", "id", "score", "shard"])

    return product


def top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """(query_id, rank from 1, id, score) of each query's ``k`` best candidates.

    Both tables have a long ``id`` and an array of long ``vector``; other
    columns are left aside.  The score is the exact integer inner product, ties
    go to the smaller id.  A candidate with the query's own id doesn't count,
    nor do vectors of another length, null vectors and vectors with null
    components.  A query with fewer candidates gets them all, one without
    any no row.  Repeats of a candidate row count once; so do repeated queries.
    """
    def usable(side: DataFrame) -> DataFrame:
        side = side.select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
        return side.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", F.isnull)).distinct()

    queries, candidates = usable(queries), usable(candidates)
    tiles = max(1, math.ceil(queries.count() / TILE))
    shards = max(1, math.ceil(candidates.count() / SHARD))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    length = F.size("vector").alias("length")
    left = queries.select("id", "vector", length, dealt(tiles).alias("tile"), every(shards).alias("shard"))
    right = candidates.select("id", "vector", length, dealt(shards).alias("shard"), every(tiles).alias("tile"))
    key = ["length", "tile", "shard"]
    lists = (left.groupBy(*key).cogroup(right.groupBy(*key))
             .applyInArrow(_product(k), "query_id long, id long, score long, shard int"))
    best = lambda rows: F.slice(F.array_sort(F.array_distinct(rows)), 1, k).alias("best")
    entry = F.struct(F.bitwise_not("score").alias("order"), "id", "score")
    part = F.floor(F.col("shard") / math.isqrt(shards))
    merged = lists.groupBy("query_id", part.alias("part")).agg(best(F.collect_list(entry)))
    merged = merged.groupBy("query_id").agg(best(F.flatten(F.collect_list("best"))))
    return (merged.select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), "hit.id", "hit.score"))
