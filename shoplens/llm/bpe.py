"""Byte-level BPE: token ids of whole texts, and the text of token ids.

The vocabulary file is a ``tokenizers`` JSON file with byte-level pieces; its
path is always an argument.  Texts are split into words by the usual byte-level
pattern.  A word is held as a contiguous array of parts beside the array of
its neighbours' merge ranks: the smallest rank is looked up, its boundary
deleted and the two ranks next to it refreshed, until no pair can merge.
Words repeat, so each worker keeps the ids of words that it has met.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.text import in_small_batches, slices

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
"""Word pattern of byte-level BPE vocabularies."""

WORD_END = regex.compile(r"(?<=\S)\s")
"""Between a visible character and white space there is always a word boundary."""

PART_CHARS = 1 << 20
"""Longer texts are split into words part by part."""

SHORT_WORD = 256
"""Bytes up to which scanning for the smallest rank beats a heap."""

CACHED_WORDS = 200_000
"""Words whose ids a worker keeps; then it starts afresh.  Results don't depend on it."""

NONE = 1 << 60


def byte_characters() -> dict[str, int]:
    """The printable characters that stand for the 256 bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in
    order for the characters from 256 on.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Pieces by id, merge ranks by pair of ids, and the special tokens of one vocabulary."""

    def __init__(self, content: str):
        spec = json.loads(content)
        to_byte = byte_characters()
        ids = spec["model"]["vocab"]
        specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.pieces = [b""] * (1 + max([*ids.values(), *specials.values()]))
        for piece, i in ids.items():
            self.pieces[i] = bytes(to_byte[c] for c in piece)
        for token, i in specials.items():
            self.pieces[i] = token.encode()
        self.bytes = [ids[c] for c, _ in sorted(to_byte.items(), key=lambda x: x[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [ids[a + b] for a, b in pairs]
        self.specials = specials
        self.special = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True))) or r"(?!)")
        self.words = _Words(self)

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        parts = [self.bytes[b] for b in word]
        if len(parts) > SHORT_WORD:
            return self._merge_long(parts)
        look_up, merged = self.ranks.get, self.merged
        ranks = list(map(look_up, zip(parts, parts[1:]), repeat(NONE)))
        while ranks:
            rank = min(ranks)
            if rank == NONE:
                break
            i = ranks.index(rank)
            parts[i] = merged[rank]
            del parts[i + 1], ranks[i]
            if i:
                ranks[i - 1] = look_up((parts[i - 1], parts[i]), NONE)
            if i < len(ranks):
                ranks[i] = look_up((parts[i], parts[i + 1]), NONE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        """As :meth:`merge`, with a heap over linked parts: no quadratic time for words without end."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap = [(self.ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in self.ranks]
        heapq.heapify(heap)
        while heap:
            rank, i = heapq.heappop(heap)
            j = after[i]
            if parts[i] < 0 or j >= len(parts) or self.ranks.get((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j], after[i] = self.merged[rank], -1, after[j]
            if after[i] < len(parts):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(parts) and (parts[a], parts[b]) in self.ranks:
                    heapq.heappush(heap, (self.ranks[parts[a], parts[b]], a))
        return [p for p in parts if p >= 0]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as 32-bit integers one after the other."""
        found, at = [], 0
        for match in self.special.finditer(text):
            found += self._plain(text[at:match.start()])
            found.append(np.int32(self.specials[match[0]]).tobytes())
            at = match.end()
        found += self._plain(text[at:] if at else text)
        return b"".join(found)

    def _plain(self, text: str) -> Iterator[bytes]:
        if len(self.words) > CACHED_WORDS:
            self.words.clear()
        while len(text) > PART_CHARS and (cut := WORD_END.search(text, PART_CHARS)):
            yield from map(self.words.__getitem__, WORDS.findall(text[:cut.start()]))
            text = text[cut.start():]
        yield from map(self.words.__getitem__, WORDS.findall(text))

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.pieces.__getitem__, ids)).decode("utf-8", "replace")


class _Words(dict):
    """Ids of each word met so far."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = np.array(self.vocabulary.merge(word.encode()), np.int32).tobytes()
        return ids


@lru_cache(maxsize=2)
def _vocabulary(content: str) -> Vocabulary:
    return Vocabulary(content)


def _shared(spark: SparkSession, path: str) -> Broadcast:
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def encode(docs: DataFrame, vocabulary: str, text: str = "text", to: str = "token_ids", back: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each whole text in column ``to`` (array of int).

    ``back`` names a column for the text decoded from these ids in the same
    pass, as :func:`decode` gives it, for checking what the tokens hold.

    Special tokens written out in a text get their own id, none is added.
    Null and empty texts have no ids.  A column already named ``to`` is
    replaced; repeated rows are encoded each.
    """
    content = _shared(docs.sparkSession, vocabulary)

    @F.arrow_udf("ids array<int>, back string")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _vocabulary(content.value)
        for batch in batches:
            for part in slices(batch):
                found = [known.encode(t) for t in part.to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                texts = [known.decode(np.frombuffer(f, np.int32).tolist()) for f in found] if back else [None] * len(found)
                yield pa.StructArray.from_arrays([ids, pa.array(texts, pa.string())], ["ids", "back"])

    column = "_tokens"
    while column in docs.columns:
        column += "_"
    added = {to: F.col(f"{column}.ids")} | ({back: F.col(f"{column}.back")} if back else {})
    return in_small_batches(docs).withColumn(column, ids_of(_column(docs, text))).withColumns(added).drop(column)


def decode(tokens: DataFrame, vocabulary: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``tokens`` with the text of each row's token ids in column ``to``.

    Special tokens are written out.  Null or no ids give an empty text.
    """
    content = _shared(tokens.sparkSession, vocabulary)

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _vocabulary(content.value)
        for batch in batches:
            values, ends = batch.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *(batch.value_lengths().fill_null(0).to_pylist())])
            yield pa.array([known.decode(values[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.string())

    return in_small_batches(tokens).withColumn(to, text_of(_column(tokens, ids)))


def _column(df: DataFrame, name: str) -> Column:
    return df[f"`{name}`"]
