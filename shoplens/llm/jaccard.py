"""Groups of documents whose sets of word shingles are similar.

Similar means that the intersection of two sets is at least ``percent``
hundredths of their union; groups are the connected components of these links.

1. Documents with equal sets form a class, so exact copies count once from here on.
2. The signatures of :mod:`shoplens.llm.partenum` bring similar sets together.  The
   sets that meet anywhere with one and the same least set form a gathering.
3. In a gathering a parity sketch rules out most pairs: sets can't differ in
   fewer elements than their sketches in bits.  What remains joins into clusters.
4. Each cluster's sets are compared exactly.

A large gathering or cluster is dealt into blocks, and every pair of blocks is
a task of its own.  Pairs are compared inside these tasks and never become
rows: a task returns one link for each set that it joins to another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.components import components
from shoplens.llm.partenum import errors, signatures
from shoplens.llm.text import distinct, in_small_batches, mix, shingles, slices, utf8, word_hashes
from shoplens.work import materialize

SKETCH_BITS = 2048
"""Bits of a set's parity sketch."""

BLOCK_SETS = 4096
"""Sketches in a block, about."""

BLOCK_ELEMENTS = 2_000_000
"""Elements in a block of sets, about."""

KNOWN_KEYS = 200_000
"""Sets whose signatures a task remembers to have sent, so that copies in its input send them once."""


def _sets(batch: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text, A-Z folded."""
    for part in slices(batch):
        values, at = distinct(*shingles(*word_hashes(*utf8(part), lower=True), size))
        yield from (values[a:b] for a, b in zip(at[:-1], at[1:], strict=True))


def _key(elements: np.ndarray) -> int:
    """A 64-bit name of a set, the same for equal sets only."""
    total = mix(elements ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64)
    return int(mix(np.array([total + np.uint64(len(elements))]))[0].astype(np.int64))


def _sketch(elements: np.ndarray) -> np.ndarray:
    """A bit for each residue: whether an odd number of elements has it."""
    odd = np.bincount((elements % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def _close(sizes: np.ndarray, sketches: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets, in order of size, that size and sketch allow to be similar; the likeliest first."""
    first, second, apart = [], [], []
    last = np.searchsorted(sizes, sizes * 100 // percent, "right")
    for i in range(len(sizes) - 1):
        if last[i] > i + 1:
            bits = np.bitwise_count(sketches[i + 1:last[i]] ^ sketches[i]).sum(1)
            near = np.flatnonzero(bits <= (sizes[i + 1:last[i]] + sizes[i]) * (100 - percent) // (100 + percent))
            first.append(np.full(len(near), i, np.int32))
            second.append((near + i + 1).astype(np.int32))
            apart.append(bits[near])
    if not first:
        return np.zeros(0, np.int32), np.zeros(0, np.int32)
    order = np.argsort(np.concatenate(apart), kind="stable")
    return np.concatenate(first)[order], np.concatenate(second)[order]


def _joined(count: int, first: np.ndarray, second: np.ndarray, similar: Callable[[int, int], bool]) -> np.ndarray:
    """A root for each of ``count`` sets: the same if a chain of similar pairs joins them.

    Each round tests one pair for every root that still has any, and leaves out the pairs joined so far.
    """
    root = np.arange(count)
    while len(first):
        _, at = np.unique(root[first], return_index=True)
        for i in at:
            a, b = root[first[i]], root[second[i]]
            if a != b and similar(int(first[i]), int(second[i])):
                root[root == max(a, b)] = min(a, b)
        keep = root[first] != root[second]
        keep[at] = False
        first, second = first[keep], second[keep]
    return root


def _links(ids: np.ndarray, root: np.ndarray) -> pa.Table:
    """(a, b) for each set but the least of its root."""
    order = np.lexsort((ids, root))
    _, begin, group = np.unique(root[order], return_index=True, return_inverse=True)
    least = np.empty(len(ids), np.int64)
    least[order] = ids[order][begin][group]
    other = ids != least
    return pa.table({"a": ids[other], "b": least[other]})


def _gathering(percent: int) -> Callable[[pa.Table], pa.Table]:
    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("n_shingles")
        sketches = np.frombuffer(b"".join(rows["sketch"].to_pylist()), np.uint64).reshape(len(rows), -1)
        pairs = _close(rows["n_shingles"].to_numpy(), sketches, percent)
        return _links(rows["id"].to_numpy(), _joined(len(rows), *pairs, lambda a, b: True))

    return joined


def _cluster(percent: int) -> Callable[[pa.Table], pa.Table]:
    def joined(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("n_shingles")
        sets = [np.frombuffer(x, np.uint64) for x in rows["elements"].to_pylist()]

        def similar(a: int, b: int) -> bool:
            total = len(sets[a]) + len(sets[b])
            common = np.sort(np.concatenate([sets[a], sets[b]]))
            return total - 2 * int((common[1:] == common[:-1]).sum()) <= errors(total, percent)

        pairs = _close(rows["n_shingles"].to_numpy(), np.stack([_sketch(s) for s in sets]), percent)
        return _links(rows["id"].to_numpy(), _joined(len(sets), *pairs, similar))

    return joined


def _in_blocks(rows: DataFrame, group: str, weight: str, limit: int) -> DataFrame:
    """``rows`` (id, ``group``, ...) once for every pair of blocks that theirs belongs to; most groups have one block."""
    blocks = rows.groupBy(group).agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"), F.count("*").alias("rows"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (rows.join(blocks.where("rows > 1").drop("rows"), group).withColumn("own", own).withColumn("other", other)
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other")).drop("blocks", "own", "other"))


def shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, n_shingles, set_key, sketch) of each row's set; documents with equal sets have equal keys."""

    @F.arrow_udf("n_shingles long, set_key long, sketch binary")
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = [(len(s), _key(s), _sketch(s).tobytes()) for s in _sets(batch, size)]
            yield pa.StructArray.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
                                              pa.array([r[2] for r in rows], pa.binary())], ["n_shingles", "set_key", "sketch"])

    return docs.select("doc_id", described("text").alias("set")).select("doc_id", "set.*")


def _signed(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(signature, doc_id) of every signature of every document's set; of equal sets that a task meets, the first only."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            ids = iter(batch.column("doc_id").to_pylist())
            for part in slices(batch.column("text")):
                found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
                for elements, doc_id in zip(_sets(part, size), ids, strict=False):
                    key = _key(elements)
                    if key not in sent:
                        if len(sent) >= KNOWN_KEYS:
                            sent.clear()
                        sent.add(key)
                        found.append(signatures(elements, percent))
                        owners.append(np.full(len(found[-1]), doc_id, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.concatenate(owners))], ["signature", "doc_id"])

    return docs.mapInArrow(signed, "signature long, doc_id long")


def _elements(docs: DataFrame, size: int) -> DataFrame:
    """``docs`` (text, set_key, ...) with the elements of each text's set; rows whose set has another key go."""

    @F.arrow_udf("binary")
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            own = iter(keys.to_pylist())
            for part in slices(texts):
                yield pa.array([s.tobytes() if _key(s) == key else None for s, key in zip(_sets(part, size), own, strict=False)], pa.binary())

    return docs.withColumn("elements", found("text", "set_key")).where(F.col("elements").isNotNull()).drop("text")


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text; other columns are left aside).

    A document's set has its distinct shingles of ``size`` words, A-Z folded;
    with fewer words, all of them as one shingle.  ``component_id`` is the
    least doc_id that links lead to, the document's own included.  Null and
    empty texts and white space have no shingles and no links.  Rows with
    equal texts are in one group, also under one doc_id; a row without doc_id
    has no links and no component.
    """
    docs = in_small_batches(docs).select(F.col("doc_id").cast("long"), "text")
    sets = materialize(shingle_sets(docs, size))
    classes = (sets.where("n_shingles > 0 and doc_id is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")))

    signed = _signed(docs.where(F.col("doc_id").isNotNull()), size, percent)
    least = F.min("doc_id").over(Window.partitionBy("signature")).alias("gathering")
    met = materialize(signed.select("doc_id", least).where("gathering <> doc_id").distinct())
    members = met.unionByName(met.select(F.col("gathering").alias("doc_id"), "gathering").distinct())
    members = members.join(sets.select("doc_id", "set_key"), "doc_id").select("gathering", "set_key").distinct()
    gathered = _in_blocks(members.join(classes, "set_key").drop("set_key").withColumn("one", F.lit(1)), "gathering", "one", BLOCK_SETS)
    near = gathered.groupBy("gathering", "low", "high").applyInArrow(_gathering(percent), "a long, b long")
    clusters = materialize(components(near).join(classes.select(F.col("id").alias("node"), "set_key", "n_shingles"), "node"))

    texts = (_elements(docs.join(clusters, F.col("doc_id") == F.col("node")), size)
             .select(F.col("node").alias("id"), "component", "n_shingles", "elements").distinct())
    compared = _in_blocks(texts, "component", "n_shingles", BLOCK_ELEMENTS)
    links = compared.groupBy("component", "low", "high").applyInArrow(_cluster(percent), "a long, b long")
    found = components(links)

    named = classes.select("set_key", "id").join(found, F.col("id") == F.col("node"), "left")
    named = named.select("set_key", F.coalesce("component", "id").alias("component_id"))
    return (sets.drop("sketch").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.when(F.col("doc_id").isNotNull(), F.col("component_id")))
                    .otherwise(F.col("doc_id")).alias("component_id")))
