"""Signatures that sufficiently similar sets share, whatever their elements.

Two sets are similar when their intersection is at least ``percent`` hundredths
of their union; then at most ``errors`` elements belong to only one of them, a
number that follows from their sizes.  For each band of sizes the domain of
elements is partitioned by a hash, and the subsets of two neighbouring parts
are enumerated, the last part being next to the first.  A subset without errors
has the same elements in both sets, so the sum of its elements' hashes is a
signature that both have.

There are so many parts that errors can't spoil every subset: either twice the
errors and one more, where that is certain, or fewer, where hashed errors do so
with a chance below ``MISS``, as rare as equal hashes of different words.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

from shoplens.llm.text import mix

WIDTH = 1.6
"""Ratio of a band's largest size to its smallest."""

MISS = 1e-10
"""Chance that two similar sets share no signature."""


def errors(total: int, percent: int) -> int:
    """Most elements that only one of two similar sets has; ``total``: both sizes added."""
    return total * (100 - percent) // (100 + percent)


def parts_for(wrong: int) -> int:
    """Parts in the partition of a band with so many errors."""
    certain = 2 * wrong + 1
    for parts in range(max(3, wrong // 2), certain):
        free = math.exp(-wrong / parts)
        spoilt = (1 - free + math.sqrt((1 - free) ** 2 + 4 * free * (1 - free))) / 2
        if wrong > 20 and parts * math.log(spoilt) < math.log(MISS):
            return parts
    return max(3, certain)


@lru_cache(maxsize=1 << 16)
def bands(size: int, percent: int) -> tuple[tuple[int, int], ...]:
    """(largest size, parts) of each band in which a set meets its similar partners.

    A set belongs to the band of its size, and to the next if a similar set
    can be that large.  Bands without errors are left out: there only equal
    sets are similar.
    """
    found, low = [], 1
    while low <= max(size, size * 100 // percent):
        high = max(int(low * WIDTH), low * 100 // percent)
        if high >= size:
            found.append((high, errors(2 * high, percent)))
        low = high + 1
    return tuple((high, parts_for(wrong)) for high, wrong in found if wrong)


def signatures(elements: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of one set of distinct 64-bit hashes."""
    found = [np.zeros(0, np.uint64)]
    for high, parts in bands(len(elements), percent):
        place = ((elements >> np.uint64(32)) % np.uint64(parts)).astype(np.int64)
        value = mix(elements + np.uint64(high))
        low = np.bincount(place, value & np.uint64(0xFFFFFFFF), parts).astype(np.uint64)
        up = np.bincount(place, value >> np.uint64(32), parts).astype(np.uint64)
        part = low + (up << np.uint64(32))
        name = np.arange(parts, dtype=np.uint64) + np.uint64(high << 24)
        found.append(mix(part + np.roll(part, -1) + mix(name)))
    return np.concatenate(found)
