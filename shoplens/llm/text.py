"""Hashes of words and word shingles, computed with numpy on whole Arrow columns.

Words are runs of bytes other than the ASCII white space ``\\x20 \\x09-\\x0D``.
All arrays are per column slice: values of all rows one after the other, and
offsets (one more than rows) that say where each row's values start.  A null
text counts as empty.  Equal words have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20
"""Arrow batches of texts that Spark sends to Python, about."""

SLICE_BYTES = 1 << 20
"""Text handled at once; it bounds a worker's memory whatever the batch size."""

PIECE_BYTES = 1 << 18
"""Bytes hashed with one set of powers; longer texts are cut between words."""

WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_ODD = 0xD6E8FEB86659FD93


def in_small_batches(docs: DataFrame) -> DataFrame:
    """``docs``, whose session from now on bounds Arrow batches by their bytes.

    Spark's own bounds let one batch hold 64 MB of texts, and a task has
    several of them at once in the executor and in Python.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """The column in consecutive slices of at most ``limit`` bytes of text, or of one row."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + limit, "right")) - 1)
        yield column.slice(at, stop - at)
        at = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a slice from :func:`slices` and each row's offset in them."""
    _, offsets, data = column.buffers()
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(ends[-1] - ends[0])
    raw = np.frombuffer(data, np.uint8, size, int(ends[0])) if size else np.zeros(0, np.uint8)
    return raw, ends - ends[0]


_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers_of_base() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2**64, for one piece."""
    if PIECE_BYTES not in _powers:
        inverse = pow(_BASE, -1, 1 << 64)
        _powers[PIECE_BYTES] = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(PIECE_BYTES, b, np.uint64))])
            for b in (_BASE, inverse))
    return _powers[PIECE_BYTES]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Consecutive byte ranges that never cut a word; only a longer word exceeds PIECE_BYTES."""
    at, end = 0, len(data)
    while at < end:
        stop = min(end, at + PIECE_BYTES)
        row = int(offsets[np.searchsorted(offsets, stop, "right") - 1])
        if row > at:
            stop = row
        else:
            white = np.flatnonzero(WHITE[data[at:stop]])
            if len(white):
                stop = at + int(white[-1]) + 1
            else:
                row_end = int(offsets[np.searchsorted(offsets, at, "right")])
                while stop < row_end:
                    white = np.flatnonzero(WHITE[data[stop:min(row_end, stop + PIECE_BYTES)]])
                    stop = stop + int(white[0]) if len(white) else min(row_end, stop + PIECE_BYTES)
                    if len(white):
                        break
        yield at, stop
        at = stop


def word_hashes(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hash of every word, and each row's offset in them; ``lower`` folds A-Z."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    up, down = _powers_of_base()
    for at, stop in _pieces(data, offsets):
        part = data[at:stop]
        if lower:
            part = LOWER[part]
        word = ~WHITE[part]
        cut = offsets[np.searchsorted(offsets, at, "left"):np.searchsorted(offsets, stop, "left")] - at
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        begins[cut] = word[cut]
        closes = word.copy()
        closes[:-1] &= ~word[1:]
        before = cut[cut > 0] - 1
        closes[before] = word[before]
        first, last = np.flatnonzero(begins), np.flatnonzero(closes)
        if len(part) > PIECE_BYTES:
            total = np.zeros(1, np.uint64)
            for i in range(0, len(part), PIECE_BYTES):
                block = part[i:i + PIECE_BYTES].astype(np.uint64) + np.uint64(1)
                total = mix(total + (block * up[:len(block)]).sum(dtype=np.uint64) + np.uint64(_ODD))
            found = total
        else:
            sums = np.zeros(len(part) + 1, np.uint64)
            np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
            found = mix((sums[last + 1] - sums[first]) * down[first])
        hashes.append(found)
        starts.append(first + at)
    begin = np.concatenate(starts)
    return np.concatenate(hashes), np.searchsorted(begin, offsets, "left")


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words; a row with fewer words has them all as its one shingle."""
    counts = np.diff(offsets)
    if not len(words):
        return words, offsets
    total = np.zeros(len(words), np.uint64)
    for j in range(min(size, len(words))):
        total[:len(words) - j] = total[:len(words) - j] * np.uint64(_ODD) + words[j:]
    keep = np.ones(len(words), bool)
    for j in range(1, size):
        keep[offsets[1:][counts >= j] - j] = False
    for n in range(1, size):
        at = offsets[:-1][counts == n]
        value = np.full(len(at), n, np.uint64)
        for j in range(n):
            value = value * np.uint64(_ODD) + words[at + j]
        total[at], keep[at] = value, True
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    return mix(total[keep]), np.concatenate([[0], np.cumsum(number)])


def distinct(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's values sorted, without repeats."""
    values = values.copy()
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        values[a:b].sort()
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    keep[offsets[:-1][np.diff(offsets) > 0]] = True
    return values[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
