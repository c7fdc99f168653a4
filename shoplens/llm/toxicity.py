"""Toxicity scores: a linear classifier on character n-grams scaled by naive Bayes ratios.

A text's features are its distinct character n-grams (bytes, A-Z folded),
hashed to a fixed number of buckets.  Labelled texts give each bucket its
log-count ratio between toxic and other texts; logistic regression then learns
a weight for each ratio-scaled feature.  Training takes a bounded sample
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
from shoplens.llm.text import LOWER, in_small_batches, slices, utf8

BITS = 18
"""Buckets for n-grams, as a power of two."""

LENGTHS = (4, 6)
"""Lengths of the n-grams in bytes."""

SURE = 3.0
"""Standard errors that a log-count ratio must differ from 0 by; smaller ratios are left out as chance."""

PER_CLASS = 3000
"""Labelled texts of each class that training uses at most."""

_seen = np.zeros(1 << BITS, np.int64)


def ngram_buckets(data: np.ndarray) -> np.ndarray:
    """Distinct n-gram buckets of one text's bytes, in no given order."""
    found = []
    for n in LENGTHS:
        if len(data) < n:
            continue
        gram = data[:len(data) - n + 1].astype(np.uint64)
        for j in range(1, n):
            gram = (gram << np.uint64(8)) | data[j:len(data) - n + 1 + j]
        found.append((((gram + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)).astype(np.int32))
    if not found:
        return np.zeros(0, np.int32)
    buckets = np.concatenate(found)
    order = np.arange(len(buckets))
    _seen[buckets] = order
    return buckets[_seen[buckets] == order]


def _texts(batch: pa.Array) -> Iterator[np.ndarray]:
    for part in slices(batch):
        data, ends = utf8(part)
        data = LOWER[data]
        yield from (data[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True))


@dataclass(frozen=True)
class Model:
    """Weight of each bucket and the constant; the score is the logistic function of their sum."""

    weights: np.ndarray
    constant: float

    def score(self, data: np.ndarray) -> float:
        buckets = ngram_buckets(data)
        return float(1 / (1 + np.exp(-np.clip(self.constant + self.weights[buckets].sum(dtype=np.float64), -30, 30))))


def fit(texts: list[np.ndarray], toxic: np.ndarray, prior: float, epochs: int = 12, rate: float = 0.05,
        decay: float = 1e-4) -> Model:
    """Train on each text's buckets; ``prior`` is the share of toxic texts among all labelled ones."""
    size = 1 << BITS
    if not len(texts) or toxic.min() == toxic.max():
        return Model(np.zeros(size, np.float32), float(np.log((prior + 1e-3) / (1 - prior + 1e-3))))
    in_toxic = np.ones(size)
    in_other = np.ones(size)
    for buckets, label in zip(texts, toxic, strict=True):
        (in_toxic if label else in_other)[buckets] += 1
    n_toxic, n_other = toxic.sum() + 2, len(toxic) - toxic.sum() + 2
    ratio = np.log(in_toxic / n_toxic) - np.log(in_other / n_other)
    ratio[(in_toxic + in_other < 5) | (np.abs(ratio) < SURE * np.sqrt(1 / in_toxic + 1 / in_other))] = 0
    weights, squares, constant, constant_squares = np.zeros(size), np.full(size, 1e-8), 0.0, 1e-8
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(texts)):
            x = ratio[texts[i]]
            error = 1 / (1 + np.exp(-np.clip(constant + weights[texts[i]] @ x, -30, 30))) - toxic[i]
            slope = error * x + decay * weights[texts[i]]
            squares[texts[i]] += slope * slope
            weights[texts[i]] -= rate * slope / np.sqrt(squares[texts[i]])
            constant_squares += error * error
            constant -= rate * error / np.sqrt(constant_squares)
    drawn = toxic.mean()
    shift = np.log(prior / (1 - prior)) - np.log(drawn / (1 - drawn))
    return Model((weights * ratio).astype(np.float32), float(constant + shift))


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = PER_CLASS) -> Model:
    """A model from ``labels`` (doc_id, ``label`` 0 or 1) and the texts of ``docs`` (doc_id, text).

    Only a text's buckets come to the driver: at most ``2 * per_class`` rows
    of ``4 << BITS`` bytes.  Without labels of both classes every text scores
    the share of toxic labels.
    """

    @F.arrow_udf("binary")
    def buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([ngram_buckets(t).tobytes() for t in _texts(batch)], pa.binary())

    rows = labelled_sample(in_small_batches(docs), labels, label, per_class).select("doc_id", "label", buckets("text").alias("found")).collect()
    rows.sort(key=lambda r: r.doc_id)
    share = labels.where(F.col(label).isin(0, 1)).agg(F.avg(label)).first()[0]
    return fit([np.frombuffer(r.found, np.int32) for r in rows], np.array([r.label for r in rows], np.int64),
               min(max(share or 0.0, 1e-3), 1 - 1e-3))


def toxicity(docs: DataFrame, model: Model, text: str = "text", to: str = "toxicity") -> DataFrame:
    """``docs`` with the probability, 0 to 1, that each whole text is toxic, in column ``to``.

    Null, empty and very short texts have no n-grams and score by the constant alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = shared.value
        for batch in batches:
            yield pa.array([known.score(t) for t in _texts(batch)], pa.float64())

    return in_small_batches(docs).withColumn(to, scores(docs[f"`{text}`"]))
