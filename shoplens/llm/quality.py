"""Quality scores: a factorisation machine on hashed words, structure statistics and length.

Every feature has a weight and a short vector; each pair of features
interacts by the product of their vectors.  With x the features, the sum over
all pairs is half of (sum of v x) squared minus the sum of (v x) squared, so a
text is scored in time linear in its words.  Training takes a bounded sample
of labelled texts; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.samples import labelled_sample
from shoplens.llm.text import distinct, in_small_batches, slices, utf8, word_hashes

BITS = 15
"""Buckets for words, as a power of two."""

FACTORS = 4
"""Length of the vectors."""

PER_CLASS = 3000
"""Labelled texts of each class that training uses at most."""

STATISTICS = ("length", "words", "distinct words", "repeated neighbours", "word length", "upper case", "digits",
              "symbols", "sentence marks", "line breaks", "beyond ASCII")
"""Structure statistics and metadata, each scaled to about 0 to 1."""

_CLASSES = np.zeros((256, 6), np.float32)
_CLASSES[0x41:0x5B, 0] = 1
_CLASSES[0x30:0x3A, 1] = 1
_CLASSES[[b for b in range(0x21, 0x7F) if not chr(b).isalnum() and chr(b) not in ".,;:?'-"], 2] = 1
_CLASSES[[ord(c) for c in ".,;:?"], 3] = 1
_CLASSES[0x0A, 4] = 1
_CLASSES[0x80:, 5] = 1


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each row's values; 0 for a row without any."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), np.float64)
    full = np.diff(offsets) > 0
    if full.any():
        sums[full] = np.add.reduceat(values, offsets[:-1][full], axis=0, dtype=np.float64)
    return sums


def features(part: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct word buckets of all rows with their offsets, and a row of statistics for each text."""
    data, ends = utf8(part)
    words, starts = word_hashes(data, ends, lower=True)
    size, count = np.diff(ends), np.diff(starts)
    classes = np.stack([_row_sums(np.ascontiguousarray(_CLASSES[:, c])[data], ends) for c in range(6)], 1)
    again = np.zeros(len(words), np.float32)
    again[1:] = words[1:] == words[:-1]
    again[starts[:-1][count > 0]] = 0
    single, at = distinct(words, starts)
    per_word, per_byte = 1 / np.maximum(count, 1), 1 / np.maximum(size, 1)
    table = np.stack([np.log1p(size) / 12, np.log1p(count) / 10, np.diff(at) * per_word,
                      _row_sums(again, starts) * per_word, np.minimum(size * per_word / 20, 2),
                      *(classes * per_byte[:, None] * [1, 4, 4, 4, 10, 2]).T], 1)
    buckets, at = distinct((single >> np.uint64(64 - BITS)).astype(np.int32), at)
    return buckets, at, table.astype(np.float32)


@dataclass(frozen=True)
class Model:
    """``rows``: weight, then vector, of each word bucket and after them of each statistic."""

    rows: np.ndarray
    constant: float

    def score(self, part: pa.Array) -> np.ndarray:
        buckets, at, table = features(part)
        scale = (1 / np.sqrt(np.maximum(np.diff(at), 1)))[:, None]
        words = self.rows[buckets]
        sums = _row_sums(words, at) * scale + table @ self.rows[1 << BITS:].astype(np.float64)
        squares = (_row_sums((words[:, 1:] ** 2).sum(1), at) * scale[:, 0] ** 2
                   + table.astype(np.float64) ** 2 @ (self.rows[1 << BITS:, 1:].astype(np.float64) ** 2).sum(1))
        effect = self.constant + sums[:, 0] + ((sums[:, 1:] ** 2).sum(1) - squares) / 2
        return 1 / (1 + np.exp(-np.clip(effect, -30, 30)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], good: np.ndarray, prior: float, epochs: int = 15,
        rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Train on (word buckets, statistics) of each text; ``prior`` is the share of good texts among all labelled ones."""
    random = np.random.default_rng(0)
    rows = np.zeros(((1 << BITS) + len(STATISTICS), 1 + FACTORS))
    constant = float(np.log(prior / (1 - prior)))
    if not len(texts) or good.min() == good.max():
        return Model(rows.astype(np.float32), constant)
    rows[:, 1:] = random.normal(0, 0.05, (len(rows), FACTORS))
    squares, own, own_squares = np.full(rows.shape, 1e-6), 0.0, 1e-6
    statistics = np.arange(1 << BITS, len(rows))
    for _ in range(epochs):
        for i in random.permutation(len(texts)):
            buckets, table = texts[i]
            at = np.concatenate([buckets, statistics])
            x = np.concatenate([np.full(len(buckets), 1 / np.sqrt(max(len(buckets), 1))), table])[:, None]
            now = rows[at]
            parts = now[:, 1:] * x
            total = parts.sum(0)
            effect = own + (now[:, 0] * x[:, 0]).sum() + ((total ** 2).sum() - (parts ** 2).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(effect, -30, 30))) - good[i]
            slope = error * np.concatenate([x, x * (total - parts)], 1) + decay * now
            squares[at] += slope * slope
            rows[at] = now - rate * slope / np.sqrt(squares[at])
            own_squares += error * error
            own -= rate * error / np.sqrt(own_squares)
    drawn = good.mean()
    return Model(rows.astype(np.float32), float(own + constant - np.log(drawn / (1 - drawn))))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = PER_CLASS) -> Model:
    """A model from ``labels`` (doc_id, ``label`` 0 or 1) and the texts of ``docs`` (doc_id, text).

    Only a text's features come to the driver, for at most ``2 * per_class``
    texts of at most ``4 << BITS`` bytes each.  Without labels of both
    classes every text scores the share of good labels.
    """

    @F.arrow_udf("buckets binary, statistics binary")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for part in slices(batch):
                buckets, at, table = features(part)
                yield pa.StructArray.from_arrays(
                    [pa.array([buckets[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary()),
                     pa.array([t.tobytes() for t in table], pa.binary())], ["buckets", "statistics"])

    rows = labelled_sample(in_small_batches(docs), labels, label, per_class).select("doc_id", "label", found("text").alias("x")).collect()
    rows.sort(key=lambda r: r.doc_id)
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
    return fit([(np.frombuffer(r.x.buckets, np.int32), np.frombuffer(r.x.statistics, np.float32)) for r in rows],
               np.array([r.label for r in rows], np.int64), min(max(0.5 if share is None else share, 1e-3), 1 - 1e-3))


def quality(docs: DataFrame, model: Model, text: str = "text", to: str = "quality") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is good, in column ``to``.

    Null and empty texts have no words and all statistics 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            for part in slices(batch):
                yield pa.array(known.score(part), pa.float64())

    return in_small_batches(docs).withColumn(to, scores(docs[f"`{text}`"]))
