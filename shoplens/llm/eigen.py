"""The greatest eigenvalues of a symmetric matrix and their vectors, by contour integration.

For every group of close eigenvalues, complex shifted solves on a circle around
the group project random vectors onto its eigenspace, and a small
Rayleigh-Ritz problem there gives the pairs.  The inertia of the shifted matrix
says how many eigenvalues lie inside each circle, so none can be missed.
"""

from __future__ import annotations

import numpy as np

NODES = 8
"""Solves on the upper half of each circle; the lower half mirrors it."""

ROUNDS = 60
NEGLIGIBLE = 1e-11
"""Eigenvalues below this share of the greatest one count as 0: rounding may have made them."""

CLOSE = 1e-6
"""Eigenvalues whose distance is below this share of the greatest one go into one circle."""


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder)."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        length = np.linalg.norm(v)
        if length > 0:
            v /= length
            a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
            a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
    return np.diag(a), np.diag(a, -1) ** 2


def above(shift: float, diagonal: np.ndarray, squares: np.ndarray) -> int:
    """How many eigenvalues exceed ``shift``: the positive pivots of the shifted matrix."""
    tiny = np.finfo(float).tiny ** 0.5
    positive, pivot = 0, 1.0
    for d, s in zip(diagonal, np.concatenate([[0.0], squares]), strict=True):
        pivot = d - shift - s / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        positive += pivot > 0
    return positive


def in_circle(matrix: np.ndarray, centre: float, radius: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues within ``radius`` of ``centre``, falling, and their unit vectors as columns."""
    size = len(matrix)
    space = np.random.default_rng(size).standard_normal((size, min(size, count + 4)))
    nodes, weights = np.polynomial.legendre.leggauss(NODES)
    turns = radius * np.exp(0.5j * np.pi * (nodes + 1))
    best, scale = np.inf, np.abs(matrix).max() * size
    for _ in range(ROUNDS):
        projected = sum(w * (t * np.linalg.solve((centre + t) * np.eye(size) - matrix, space)).real for w, t in zip(weights, turns, strict=True))
        basis, _ = np.linalg.qr(projected)
        values, mixed = np.linalg.eigh(basis.T @ matrix @ basis)
        space = basis @ mixed
        errors = np.abs(matrix @ space - space * values).max(axis=0)
        inside = np.flatnonzero(np.abs(values - centre) < radius)
        inside = np.sort(inside[np.argsort(errors[inside])][:count])[::-1]
        error = errors[inside].max(initial=0)
        if len(inside) == count:
            if error >= best / 2 and best <= 1e-12 * scale:
                return found
            if error < best:
                best, found = error, (values[inside], space[:, inside])
    raise ArithmeticError(f"{count} eigenvalues lie within {radius} of {centre}, but they did not settle in {ROUNDS} rounds")


def greatest(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` greatest eigenvalues of a matrix without negative ones, falling, and their unit vectors as columns.

    Fewer if the others are 0.
    """
    diagonal, squares = tridiagonal(matrix)
    top = float(np.trace(matrix))
    levels: list[float] = []
    while len(levels) < len(matrix):
        low, high = 0.0, levels[-1] if levels else top * (1 + CLOSE)
        while high - low > CLOSE / 16 * max(high, NEGLIGIBLE * top):
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle, diagonal, squares) > len(levels) else (low, middle)
        levels.append((low + high) / 2)
        done = len(levels) > count and levels[-2] - levels[-1] > CLOSE * levels[0]
        if done or levels[-1] <= NEGLIGIBLE * levels[0]:
            break
    values, vectors = [np.zeros(0)], [np.zeros((len(matrix), 0))]
    wanted = sum(level > NEGLIGIBLE * levels[0] for level in levels[:count]) if levels else 0
    at = 0
    while at < wanted:
        end = at + 1
        while end < len(levels) and levels[end - 1] - levels[end] <= CLOSE * levels[end - 1]:
            end += 1
        gaps = [levels[at - 1] - levels[at] if at else top, levels[end - 1] - (levels[end] if end < len(levels) else 0.0)]
        centre, radius = (levels[at] + levels[end - 1]) / 2, (levels[at] - levels[end - 1] + min(gaps)) / 2
        inside = above(centre - radius, diagonal, squares) - above(centre + radius, diagonal, squares)
        found = in_circle(matrix, centre, radius, inside)
        values.append(found[0])
        vectors.append(found[1])
        at = end
    return np.concatenate(values)[:wanted], np.hstack(vectors)[:, :wanted]
