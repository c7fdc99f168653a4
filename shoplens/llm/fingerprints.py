"""Document fingerprints whose likeness estimates how much two texts share.

A fingerprint keeps the hash of every word shingle that is below a fixed
fraction of all hashes, however long the text is.  So fingerprints of very
unequal texts compare hash by hash, and the union of several is the fingerprint
of the texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import distinct, in_small_batches, mix, shingles, slices, utf8, word_hashes

SHINGLE_WORDS = 5
FRACTION = 4
"""One in so many hashes is below the threshold."""

NONE_KEPT = "="
"""Begins the fingerprint of a text none of whose hashes is; a digest of all follows, which tells such texts apart."""

BITS = 48
DIGITS = BITS // 4
THRESHOLD = (1 << BITS) // FRACTION


def sketch(elements: np.ndarray) -> np.ndarray:
    """The kept hashes of one text's distinct shingles, in order."""
    elements = elements >> np.uint64(64 - BITS)
    return elements[:int(np.searchsorted(elements, THRESHOLD))]


def written(elements: np.ndarray) -> str:
    """The fingerprint of one text's distinct shingles."""
    kept = "".join(h[16 - DIGITS:] for h in _hexadecimal(sketch(elements)))
    return kept if kept or not len(elements) else NONE_KEPT + _hexadecimal(mix(elements.sum(keepdims=True)))[0]


def fingerprints(docs: DataFrame, text: str = "text", to: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each whole text in column ``to``: hexadecimal, 12 digits for each hash.

    Texts with the same distinct shingles have equal fingerprints.  Null and
    empty texts have an empty one, and so has white space; a text of fewer
    than five words has one shingle.
    """

    @F.arrow_udf("string")
    def printed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(batch):
                values, at = distinct(*shingles(*word_hashes(*utf8(part)), SHINGLE_WORDS))
                yield pa.array([written(values[a:b]) for a, b in zip(at[:-1], at[1:], strict=True)], pa.string())

    return in_small_batches(docs).withColumn(to, printed(docs[f"`{text}`"]))


def _hexadecimal(values: np.ndarray) -> list[str]:
    text = values.astype(">u8").tobytes().hex()
    return [text[i:i + 16] for i in range(0, len(text), 16)]


def compared(one: str, other: str) -> tuple[float, float]:
    """Estimates of the share of all shingles that two texts have in common, and of the first one's that the other has.

    Equal fingerprints give 1 and 1, others of which one has no hashes 0 and 0.
    """
    if one == other:
        return 1.0, 1.0
    if not one or not other or NONE_KEPT in (one[0], other[0]):
        return 0.0, 0.0
    first, second = ({text[i:i + DIGITS] for i in range(0, len(text), DIGITS)} for text in (one, other))
    both = len(first & second)
    return both / len(first | second), both / len(first)


def likeness(one: str, other: str) -> Column:
    """(likeness, containment), as of :func:`compared`, of two columns of fingerprints; null counts as empty."""

    @F.arrow_udf("likeness double, containment double")
    def estimated(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for first, second in batches:
            found = [compared(a or "", b or "") for a, b in zip(first.to_pylist(), second.to_pylist(), strict=True)]
            yield pa.StructArray.from_arrays([pa.array([f[i] for f in found], pa.float64()) for i in (0, 1)], ["likeness", "containment"])

    return estimated(one, other)
