"""Pseudo-likelihood of texts under a small bidirectional window network.

Every word is masked in turn and predicted from the words on both sides; the
sum of the logarithms of these conditional probabilities scores the text.  The
network predicts a word's class, and the word within its class has its share
of the class in the whole corpus.  Frequent words are classes of their own; all
others are classed by their shape: capitals, length and the punctuation at
their end, which tell where sentences begin and end.

Both learn from all words of all documents.  The counts are a table with a row
for each distinct word.  The network trains in the tasks that read the texts,
in a few rounds: each takes its part of the documents, and between rounds the
tasks' weights are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import WHITE, in_small_batches, mix, slices, utf8, word_hashes
from shoplens.work import materialize

KNOWN = 1 << 18
"""Most frequent words whose counts every task has, at most; the counts of all others are joined."""

NEAR = 1024
"""Classes of words around a masked one; class 0 stands for the place before a text and after it."""

NEAR_SHARED = 256
"""How many of these are for words that aren't frequent: one for each shape."""

CLASSES = 128
"""Classes of masked words."""

SHARED = 32
"""How many of these are for words that aren't frequent: one for each shape without its length."""

REACH = 3
"""Words on each side that a prediction sees."""

WIDTH = 16
"""Length of the vector that stands for a neighbouring word's class."""

HIDDEN = 32
"""Width of the network's hidden layer."""

ROUNDS = 3
"""Parts of the documents between which weights are averaged."""

PASSES = 1
"""Times that training goes through all documents, however many there are; a small corpus needs more."""

AVERAGED_IN = 16
"""Tasks that add up the weights of all others."""

COUNTED = 1 << 21
"""Words that a task counts before it passes the counts on."""

AT_ONCE = 1 << 12
"""Words predicted at once."""

STEP = 1 << 10
"""Words learnt in one step."""

BEGINS = np.full(256, 2, np.uint8)
"""Part of a word's shape by its first byte: small letter, capital, other ASCII, other."""
BEGINS[0x61:0x7B], BEGINS[0x41:0x5B], BEGINS[0x80:] = 0, 1, 3

ENDS = np.full(256, 3, np.uint8)
"""Part of a word's shape by its last byte: letter, pause, end of a sentence, other."""
ENDS[0x61:0x7B] = ENDS[0x41:0x5B] = ENDS[0x80:] = 0
ENDS[list(b",;:")], ENDS[list(b".!?")] = 1, 2

CAPITAL = np.zeros(256, np.uint8)
"""1 for second bytes of words in capitals, and of Latin capitals with accents."""
CAPITAL[0x41:0x5B] = CAPITAL[0x80:0xA0] = 1


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a slice of texts, with the word's shape as its lowest byte, and each text's offset in them."""
    data, offsets = utf8(texts)
    hashes, at = word_hashes(data, offsets)
    if not len(hashes):
        return hashes, at
    word = ~WHITE[data]
    begins, closes = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    closes[:-1] &= ~word[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]
    begins[cut], closes[cut - 1] = word[cut], word[cut - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(closes)
    shape = BEGINS[data[first]] | ENDS[data[last]] << 2 | CAPITAL[data[np.minimum(first + 1, last)]] << 4
    shape |= np.minimum((last - first) // 2, 7).astype(np.uint8) << 5
    return hashes & ~np.uint64(NEAR_SHARED - 1) | shape, at


def shuffling(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """An order of the words that shuffles each text's own; equal texts are shuffled alike."""
    size = np.diff(at)
    place = (np.arange(len(words)) - np.repeat(at[:-1], size)).astype(np.uint64)
    row = np.repeat(np.arange(len(size), dtype=np.uint64), size)
    return np.argsort(row << np.uint64(40) | mix(words + mix(place + np.uint64(1))) >> np.uint64(24), kind="stable")


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) of the words of all texts by their keys; each task adds up its own documents first."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def added() -> pa.RecordBatch:
            found, number = np.unique(np.concatenate(waiting), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(number.astype(np.int64))], ["word", "count"])

        waiting: list[np.ndarray] = []
        for batch in batches:
            for part in slices(batch.column(0)):
                waiting.append(word_keys(part)[0])
                if sum(map(len, waiting)) >= COUNTED:
                    yield added()
                    waiting = []
        if waiting:
            yield added()

    return in_small_batches(docs).select("text").mapInArrow(counted, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Words:
    """What all tasks know of the words: ``hashes``, in order, of the frequent ones and for each
    its class among neighbours and the logarithm of its count, and the logarithm of each masked
    class's total.

    Logarithms are of one more than counted, which keeps unseen words possible.
    """

    hashes: np.ndarray
    near: np.ndarray
    logs: np.ndarray
    totals: np.ndarray

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each word is in ``hashes``, and whether it is there."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return at, self.hashes[at] == words

    def frequent(self) -> Words:
        """Only the words with a class of their own, which is all that training needs."""
        own = self.near > 0
        return Words(self.hashes[own], self.near[own], self.logs[own], self.totals)

    def classes(self, words: np.ndarray, at: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's class as a neighbour and as a masked word."""
        near = (words & np.uint64(NEAR_SHARED - 1)).astype(np.int16) + np.int16(NEAR - NEAR_SHARED)
        if len(self.hashes):
            own = np.where(found, self.near[at], 0)
            near = np.where(own > 0, own, near)
        masked = (words & np.uint64(SHARED - 1)).astype(np.int16) + np.int16(CLASSES - SHARED)
        return near, np.where(near <= CLASSES - SHARED, near - np.int16(1), masked)


def classify(counts: DataFrame, known: int = KNOWN) -> tuple[Words, DataFrame]:
    """Classes and totals from (word, count), and the rows of all words that :class:`Words` doesn't have."""
    size = F.floor(F.log2("count") * 16)
    least, held = 0, 0
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        held += row["count"]
        if held > known:
            least = row["size"] + 1
            break
    top = counts.where(size >= least).toArrow()
    hashes, number = top["word"].to_numpy().view(np.uint64), top["count"].to_numpy()
    order = np.argsort(hashes)
    hashes, number = hashes[order], number[order]
    near, ranked = np.zeros(len(hashes), np.int16), np.lexsort((hashes, -number))[:NEAR - NEAR_SHARED - 1]
    near[ranked] = 1 + np.arange(len(ranked))
    totals = np.ones(CLASSES)
    for row in counts.groupBy(F.col("word").bitwiseAND(SHARED - 1).alias("shared")).agg(F.sum(F.col("count") + 1).alias("total")).collect():
        totals[CLASSES - SHARED + row["shared"]] += row["total"]
    for i in ranked[:CLASSES - SHARED]:
        totals[near[i] - 1] = number[i] + 1
        totals[CLASSES - SHARED + (int(hashes[i]) & SHARED - 1)] -= number[i] + 1
    return Words(hashes, near, np.log(number + 1.0), np.log(totals)), counts.where(size < least)


def padded(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts' values with REACH zeros before and after each text, and where the values are."""
    place = np.arange(len(values)) + REACH * np.repeat(np.arange(1, len(at)), np.diff(at))
    wide = np.zeros(len(values) + REACH * len(at), values.dtype)
    wide[place] = values
    return wide, place


def text_sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The sum of each text's values, 0 without any, whatever texts stand beside it."""
    total, some = np.zeros(len(at) - 1), np.diff(at) > 0
    total[some] = np.add.reduceat(values, at[:-1][some]) if some.any() else 0
    return total


class Network:
    """``table``: a vector for each class; those of the words around a masked one, side by side, give its hidden layer.

    All weights are parts of one array, followed by the sums of squared slopes
    that set the size of training's steps.  Before any training the network
    gives each masked class its share of ``totals`` (logarithms).
    """

    SHAPES = ((NEAR, WIDTH), (2 * REACH * WIDTH, HIDDEN), (HIDDEN,), (HIDDEN, CLASSES), (CLASSES,))
    PLACES = (*range(REACH), *range(REACH + 1, 2 * REACH + 1))

    def __init__(self, state: np.ndarray | None = None, totals: np.ndarray | None = None) -> None:
        ends = np.cumsum([0, *(int(np.prod(shape)) for shape in self.SHAPES * 2)])
        half = len(self.SHAPES)
        fresh = state is None
        if fresh:
            state = np.zeros(ends[-1], np.float32)
            state[:ends[2]] = np.random.default_rng(0).normal(0, 0.1, ends[2])
            state[ends[half]:] = 1e-4
        self.state = state
        parts = [state[a:b].reshape(shape) for a, b, shape in zip(ends[:-1], ends[1:], self.SHAPES * 2, strict=True)]
        self.weights, self.squares = parts[:half], parts[half:]
        self.table, self.places, self.bias, self.out, self.out_bias = self.weights
        if fresh and totals is not None:
            self.out_bias[:] = totals - np.log(np.exp(totals).sum())

    def __reduce__(self) -> tuple:
        return Network, (self.state,)

    def around(self, near: np.ndarray) -> np.ndarray:
        """The vectors around each word but the REACH first and last of ``near``, side by side."""
        rows, size = self.table.take(near, 0), len(near) - 2 * REACH
        return np.concatenate([rows[begin:begin + size] for begin in self.PLACES], 1)

    def hidden(self, around: np.ndarray) -> np.ndarray:
        total = around @ self.places
        total += self.bias
        return np.tanh(total, out=total)

    def log_probabilities(self, near: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Of the class of each masked word, all in a row, given the classes around it; both from :func:`padded`."""
        found = np.zeros(len(classes))
        for i in range(REACH, len(near) - REACH, AT_ONCE):
            own = classes[i:min(i + AT_ONCE, len(near) - REACH)]
            scores = self.hidden(self.around(near[i - REACH:i + len(own) + REACH])) @ self.out
            scores += self.out_bias
            given = scores[np.arange(len(own)), own]
            found[i:i + len(own)] = given - np.log(np.exp(scores, out=scores) @ np.ones(CLASSES, np.float32))
        return found

    def learn(self, near: np.ndarray, classes: np.ndarray, words: np.ndarray, random: np.random.Generator, rate: float = 0.05) -> None:
        """One pass over all masked words, a stretch of text at a time in random order; ``words``: 1 where there is a word, else 0."""
        for i in random.permutation(np.arange(REACH, len(near) - REACH, STEP)):
            stop = min(i + STEP, len(near) - REACH)
            own, beside, weight = classes[i:stop], near[i - REACH:stop + REACH], words[i:stop]
            if not weight.any():
                continue
            around = self.around(beside)
            hidden = self.hidden(around)
            error = hidden @ self.out
            error += self.out_bias
            np.exp(error, out=error)
            scale = weight / np.sqrt(weight.sum())
            error *= (scale / (error @ np.ones(CLASSES, np.float32)))[:, None]
            error[np.arange(len(own)), own] -= scale
            inner = (error @ self.out.T) * (1 - hidden ** 2)
            outer, slopes = inner @ self.places.T, np.zeros((len(beside), WIDTH), np.float32)
            for place, begin in enumerate(self.PLACES):
                slopes[begin:begin + len(own)] += outer[:, place * WIDTH:(place + 1) * WIDTH]
            for part, squares, slope in zip(self.weights[1:], self.squares[1:], (around.T @ inner, inner.sum(0), hidden.T @ error, error.sum(0)), strict=True):
                squares += slope ** 2
                part -= rate * slope / np.sqrt(squares)
            order = np.argsort(beside, kind="stable")
            rows, first = np.unique(beside[order], return_index=True)
            slope = np.add.reduceat(slopes.take(order, 0), first, 0)
            squares = self.squares[0][rows] + slope ** 2
            self.squares[0][rows] = squares
            self.table[rows] -= rate * slope / np.sqrt(squares)


def fit(docs: DataFrame, words: Words, passes: int = PASSES) -> Network:
    """Go through all words of ``docs`` (doc_id, text) ``passes`` times; before that every class has its share of all words."""
    network, spark = Network(totals=words.totals), docs.sparkSession
    for part in [*range(ROUNDS)] * passes:
        shared = spark.sparkContext.broadcast((words.frequent(), network))

        def learnt(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known, start = shared.value
            own, random, seen = Network(start.state.copy()), np.random.default_rng(0), 0
            for batch in batches:
                for texts in slices(batch.column(0)):
                    hashes, at = word_keys(texts)
                    near, masked = known.classes(hashes, *known.find(hashes))
                    (near, _), (masked, _), (there, _) = padded(near, at), padded(masked, at), padded(np.ones(len(hashes), np.float32), at)
                    own.learn(near, masked, there, random)
                    seen += len(hashes)
            if seen:
                yield weighted(own.state.astype(np.float64) * seen, seen)

        def weighted(total: np.ndarray, seen: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([seen], pa.int64())], ["total", "seen"])

        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = 0, 0
            for batch in batches:
                for one, number in zip(batch.column(0), batch.column(1), strict=True):
                    total, seen = total + np.frombuffer(one.as_buffer(), np.float64), seen + number.as_py()
            if seen:
                yield weighted(total, seen)

        chosen = in_small_batches(docs).where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == part).select("text")
        sums = chosen.mapInArrow(learnt, "total binary, seen long").repartition(AVERAGED_IN).mapInArrow(added, "total binary, seen long").collect()
        if sums:
            total = sum(np.frombuffer(row["total"], np.float64) for row in sums)
            network = Network((total / sum(row["seen"] for row in sums)).astype(np.float32))
    return network


def train(docs: DataFrame, known: int = KNOWN, passes: int = PASSES) -> tuple[Words, DataFrame, Network]:
    """Words, the counts of those that aren't among the ``known`` most frequent, and a network, from all texts of ``docs`` (doc_id, text).

    The driver gets at most ``known`` words with their counts, and weights whose size is fixed.
    """
    counts = materialize(word_counts(docs))
    words, others = classify(counts, known)
    return words, others, fit(docs, words, passes)


def likelihoods(docs: DataFrame, words: Words, others: DataFrame, network: Network, text: str = "text", to: str = "log_likelihood", number: str = "n_words",
                shuffled: str | None = None) -> DataFrame:
    """``docs`` with each whole text's number of words and its log pseudo-likelihood (0 without words).

    Column ``shuffled``, where named, has that of the text's words in a random
    order, the same for equal texts: natural wording scores well above it.
    Repeated rows are scored alike.

    The counts of words that tasks don't know are joined to the distinct words of each text.
    """
    shared = docs.sparkSession.sparkContext.broadcast((words, network))

    @F.arrow_udf("number long, total double, other double, words array<long>, times array<long>")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, net = shared.value
        for batch in batches:
            for part in slices(batch):
                hashes, at = word_keys(part)
                place, found = known.find(hashes)
                near, masked = known.classes(hashes, place, found)
                shares = -known.totals[masked]
                shares[found] += known.logs[place[found]]

                def total(order: slice | np.ndarray) -> np.ndarray:
                    (around, there), (own, _) = padded(near[order], at), padded(masked[order], at)
                    return text_sums(shares[order] + net.log_probabilities(around, own)[there], at)

                natural = total(slice(None))
                other = total(shuffling(hashes, at)) if shuffled else natural
                row, rare = np.repeat(np.arange(len(part)), np.diff(at))[~found], hashes[~found]
                order = np.lexsort((rare, row))
                row, rare = row[order], rare[order]
                first = np.flatnonzero(np.concatenate([np.ones(min(1, len(row)), bool), (row[1:] != row[:-1]) | (rare[1:] != rare[:-1])]))
                ends = pa.array(np.searchsorted(row[first], np.arange(len(part) + 1)), pa.int32())
                times = np.diff(np.append(first, len(row)))
                yield pa.StructArray.from_arrays(
                    [pa.array(np.diff(at), pa.int64()), pa.array(natural), pa.array(other), pa.ListArray.from_arrays(ends, pa.array(rare[first].view(np.int64))),
                     pa.ListArray.from_arrays(ends, pa.array(times, pa.int64()))], ["number", "total", "other", "words", "times"])

    kept = [c for c in docs.columns if c not in (to, number, shuffled)]
    rows = (in_small_batches(docs).select(F.monotonically_increasing_id().alias("id"), scored(docs[f"`{text}`"]).alias("scored"), F.struct(*(docs[f"`{c}`"] for c in kept)).alias("row"))
            .select("id", "scored", *(F.col("row")[c].alias(f"column_{i}") for i, c in enumerate(kept)))
            .select("*", F.posexplode_outer(F.arrays_zip("scored.words", "scored.times")).alias("nth", "rare")))
    first = F.coalesce("nth", F.lit(0)) == 0
    rows = rows.select("id", F.coalesce("rare.words", F.xxhash64("id")).alias("word"), F.coalesce("rare.times", F.lit(0)).alias("times"),
                       *(F.when(first, F.col(c)).alias(n) for c, n in (("scored.number", "number"), ("scored.total", "total"), ("scored.other", "other"))),
                       *(F.when(first, F.col(f"column_{i}")).alias(f"column_{i}") for i in range(len(kept))))
    rarely = F.sum(F.col("times") * F.log(F.coalesce("count", F.lit(0)) + 1))
    totals = [(F.first(c, True) + rarely).alias(name) for c, name in (("total", to), ("other", shuffled)) if name]
    return (rows.join(others, "word", "left").groupBy("id")
            .agg(*(F.first(f"column_{i}", True).alias(c) for i, c in enumerate(kept)), F.first("number", True).alias(number), *totals).drop("id"))
