"""Whitened vectors against numpy's own eigenvectors, and the eigenvalue search on awkward matrices."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shoplens.llm import eigen, queries, whitening


def table_of(spark, folder, vectors):
    rows = [(i * 3, v, i % 2) for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n int").write.parquet(f"{folder}/embeddings.parquet")
    return folder


def test_every_clause_against_numpy(spark, scratch_dir):
    random = np.random.default_rng(3)
    vectors = [[float(np.float32(c)) for c in v] for v in random.standard_normal((300, 7)) * [3, 2, 1, 0.5, 0.2, 0.1, 0.1] + 0.3]
    odd = [None, [1.0, None] + [0.0] * 5, [math.nan] * 7, [math.inf] * 7, *vectors[:90], [-0.0] * 7, [0.0] * 7]
    rows = queries.whitened_vectors(spark, table_of(spark, scratch_dir, vectors + odd)).collect()
    kept = {i * 3: v for i, v in enumerate(vectors + odd) if v and all(c is not None and math.isfinite(c) for c in v)}
    found = {(r.vec_id, r.component): r for r in rows}
    assert len(rows) == len(found) == 4 * len(kept)

    whole = {i: [math.floor(256 * c) for c in v] for i, v in kept.items()}
    distinct = np.array(sorted(set(map(tuple, whole.values()))))
    n, sums = len(distinct), [int(s) for s in distinct.sum(axis=0)]
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    for component in range(1, 5):
        value, direction = values[-component], directions[:, -component]
        expected = {i: float((np.array(x) - np.array(sums) / n) @ direction / math.sqrt(value)) for i, x in whole.items()}
        sign = math.copysign(1, expected[0] * found[0, component].whitened)
        for i, x in whole.items():
            row = found[i, component]
            assert row.whitened == pytest.approx(sign * expected[i], abs=1e-9)
            assert row.n == n and row.deviation == sum((n * c - s) ** 2 for c, s in zip(x, sums, strict=True))
            assert row.explained == pytest.approx(value / values.sum(), rel=1e-9) and row.identity_error < 1e-9


@pytest.mark.parametrize(("vectors", "components"), [([], 0), ([[1.0, 2.0]] * 3, 0), ([[]], 0), ([[1.0, 2.0], [2.0, 4.0]], 1), ([[0.5], [1.5], [1.5, 2.0]], 1)])
def test_few_directions_and_lengths(spark, scratch_dir, vectors, components):
    rows = queries.whitened_vectors(spark, table_of(spark, scratch_dir, vectors)).collect()
    assert {r.component for r in rows} == set(range(1, components + 1))
    assert len(rows) == components * 2 and all(abs(r.whitened) == pytest.approx(1) for r in rows)


def test_numbers_beyond_64_bits(spark):
    rows = [([2 ** 40, 1], "a"), ([-(2 ** 40), 1], "b"), (None, "c"), ([1], "d"), ([1, None], "e")]
    vectors = spark.createDataFrame(rows, "vector array<long>, deviation string")
    made = {r.deviation: r.whitening for r in whitening.whiten(vectors, whitening.fit(vectors, 4)).collect()}
    assert made["a"].deviation == made["b"].deviation == 2 ** 82 and made["c"] is made["d"] is made["e"] is None
    assert abs(made["a"].whitened[0]) == pytest.approx(1) and len(made["a"].whitened) == 1


@pytest.mark.parametrize("values", [
    [5.0], [5.0, 5.0], [0.0, 0.0, 0.0], [3.0, 3.0, 3.0, 3.0, 3.0, 1.0], [1e6, 1.0, 0.9, 0.8, 0.7, 0.1], [2.0, 1.0, 0.0, 0.0, 0.0, 0.0],
    [1.0, 1 - 1e-7, 1 - 2e-7, 0.5, 0.5 + 1e-8, 0.2], [1 + i * 9e-7 for i in range(30)], [float(i * i) for i in range(64)]])
def test_greatest_eigenvalues(values):
    turn, _ = np.linalg.qr(np.random.default_rng(5).standard_normal((len(values), len(values))))
    matrix = (turn * np.array(values)) @ turn.T
    found, vectors = eigen.greatest((matrix + matrix.T) / 2, 4)
    assert found == pytest.approx([v for v in sorted(values, reverse=True)[:4] if v > 0], rel=1e-9)
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-12 * max(values)
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-9
