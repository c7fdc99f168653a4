"""Whitening of integer vectors: their main components, each scaled to variance 1.

Means and covariances are over the distinct vectors, summed in tasks and added
up by Spark; only the matrix of the dimensions comes to the driver.  A partial
sum takes less room than the vectors it sums unless a task holds fewer vectors
than they have dimensions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.eigen import greatest
from shoplens.work import materialize

EXACT = "decimal(38,0)"


@dataclass(frozen=True)
class Whitening:
    """What :func:`whiten` needs: number and sums of the distinct vectors, and the components as columns.

    ``error`` is the largest entry by which the covariance of the distinct
    vectors, once whitened, differs from the identity.
    """

    count: int
    sums: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float
    error: float = 0.0


def usable(vector: str) -> Column:
    """Whether a column of vectors has a vector with finite entries only; never null."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def complete(vector: str) -> Column:
    """Whether a column of vectors has a vector without null entries; never null."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull()), F.lit(False))


def deviations(column: pa.Array, count: int, sums: np.ndarray) -> np.ndarray:
    """``count`` times the distance of every vector of a batch from the mean, in whole numbers.

    64-bit numbers where the sum of their squares can't overflow, else Python's.
    """
    vectors = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), len(sums))
    bound = count * max(abs(int(vectors.max(initial=0))), abs(int(vectors.min(initial=0)))) + max((abs(int(s)) for s in sums), default=0)
    kind = np.int64 if bound * bound * max(1, len(sums)) < 1 << 63 else object
    return vectors.astype(kind) * count - sums.astype(kind)


def added_up(vectors: DataFrame, partial: Callable[[pa.Array], np.ndarray], kind: str) -> dict[int, object]:
    """The sums by position of the flat arrays that ``partial`` makes of batches of vectors."""

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = partial(batch.column(0))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int64()), pa.array(map(str, total), pa.string())], ["at", "part"])

    rows = vectors.mapInArrow(summed, "at long, part string").groupBy("at").agg(F.sum(F.col("part").cast(kind)).alias("total"))
    return {r.at: r.total for r in rows.collect()}


def fit(vectors: DataFrame, components: int, vector: str = "vector") -> Whitening:
    """The main components of the distinct vectors in a column of arrays of long.

    There are fewer than asked for if the vectors vary in fewer directions, and
    none without two different vectors.  Vectors that are or hold null don't count.  If lengths
    differ, only vectors of the most frequent length count (of equally frequent
    ones, the greatest).
    """
    distinct = materialize(vectors.select(F.col(vector).alias("vector")).where(complete("vector")).distinct())
    lengths = distinct.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    length, count = lengths.first() or (0, 0)
    distinct = distinct.where(F.size("vector") == length)

    def sums_of(column: pa.Array) -> np.ndarray:
        return deviations(column, 1, np.zeros(length, np.int64)).sum(axis=0, dtype=object)

    found = added_up(distinct, sums_of, EXACT) if length else {}
    sums = np.array([int(found[i]) for i in range(length)], dtype=object)

    def products_of(column: pa.Array) -> np.ndarray:
        centred = (deviations(column, count, sums) / count).astype(float)
        return (centred.T @ centred).ravel()

    found = added_up(distinct, products_of, "double") if length else {}
    covariance = np.array([found[i] for i in range(length * length)]).reshape(length, length) / max(count, 1)
    variances, directions = greatest((covariance + covariance.T) / 2, components)
    model = Whitening(count, sums, variances, directions, float(np.trace(covariance)))
    pairs = [(i, j) for i in range(len(variances)) for j in range(i + 1)]
    if not pairs:
        return model
    white = whiten(distinct, model, to="w").agg(*(F.covar_pop(F.col("w.whitened")[i], F.col("w.whitened")[j]) for i, j in pairs)).first()
    return replace(model, error=max(abs(c - (i == j)) for c, (i, j) in zip(white, pairs, strict=True)))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "vector", to: str = "whitening") -> DataFrame:
    """``vectors`` with a struct column ``to``: deviation and whitened.

    ``deviation`` is the exact sum of squares of ``count`` times the vector less
    the sums; ``whitened`` has one number for each component.  Equal vectors get
    equal results.  The struct is null for vectors that are or hold null or have
    another length than the model's.
    """
    length, count, sums = len(model.sums), model.count, model.sums
    scale = model.components / np.sqrt(model.variances)

    @F.arrow_udf("deviation string, whitened array<double>")
    def made(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            away = deviations(column, count, sums)
            squares = pa.array(map(str, (away * away).sum(axis=1)), pa.string())
            white = ((away / max(count, 1)).astype(float) @ scale).ravel()
            offsets = pa.array(np.arange(len(column) + 1) * scale.shape[1], pa.int32())
            yield pa.StructArray.from_arrays([squares, pa.ListArray.from_arrays(offsets, pa.array(white, pa.float64()))], ["deviation", "whitened"])

    fits = complete(vector) & (F.size(vector) == length)
    found = made(F.when(fits, F.col(vector)).otherwise(F.array_repeat(F.lit(0).cast("long"), length)))
    return vectors.withColumn(to, found).withColumn(to, F.when(fits, F.struct(F.col(to)["deviation"].cast(EXACT).alias("deviation"), F.col(to)["whitened"].alias("whitened"))))
