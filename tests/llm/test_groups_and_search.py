"""Similarity groups, components, fingerprints and exact search against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shoplens.llm import jaccard
from shoplens.llm.components import components
from shoplens.llm.fingerprints import compared, fingerprints, likeness
from shoplens.llm.partenum import signatures
from shoplens.llm.topk import top_k


def groups(texts: list[str | None], size: int, percent: int) -> list[tuple[int, int]]:
    """(number of shingles, least linked number) of each text, counted from 1."""
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set()))
    root = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= percent * len(one | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), root[i] + 1) for i, s in enumerate(sets)]


@pytest.mark.parametrize("size, percent, block", [(3, 90, 4096), (5, 80, 4096), (3, 90, 3)])
def test_similar_groups(docs_of, prose, monkeypatch, size, percent, block):
    """Copies with more and more edits, so that links form chains; with tiny blocks, groups span several tasks."""
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    monkeypatch.setattr(jaccard, "BLOCK_ELEMENTS", block * 500)
    texts: list[str | None] = [None, "", " \n", "one", "One", "a b c", "a b c d", prose(300, 7), prose(300, 7)]
    for base in range(4):
        words = prose(120 + 60 * base, base).split()
        for edit in range(12):
            words[random.Random(100 * base + edit).randrange(len(words))] = f"new{edit}"
            texts.append(" ".join(words))
    found = jaccard.similar_groups(docs_of(texts, component_id=["clash"] * len(texts)), size, percent).orderBy("doc_id").collect()
    assert [(r.n_shingles, r.component_id) for r in found] == groups(texts, size, percent)


def test_no_documents(docs_of):
    assert jaccard.similar_groups(docs_of([])).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    random_ = np.random.default_rng(0)
    for size in (*range(5, 60), 100, 333, 1000):
        one = np.unique(random_.integers(0, 1 << 63, size).astype(np.uint64))
        for other in (one[len(one) * (100 - percent) // 100:], np.concatenate([one, random_.integers(0, 1 << 63, len(one) * (100 - percent) // percent).astype(np.uint64)])):
            if len(other) != len(one):
                assert len(np.intersect1d(signatures(one, percent), signatures(other, percent)))


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 200), (None, 3), (5, 4), (5, 4)]
    found = dict(components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 120)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints(docs_of, prose):
    long, short = prose(4000, 1), "five words are in here"
    texts = [long, long, long + " " + prose(4000, 2), prose(4000, 3), short, None, " "]
    docs = fingerprints(docs_of(texts, fingerprint=["clash"] * 7))
    prints = [r.fingerprint for r in docs.orderBy("doc_id").collect()]
    assert prints[0] == prints[1] and prints[5] == prints[6] == "" and prints[4]
    pairs = docs.sparkSession.createDataFrame([(0, prints[0], prints[1]), (1, prints[0], prints[2]), (2, prints[0], prints[3]), (3, prints[0], ""), (4, None, "")],
                                              "pair int, one string, other string")
    found = [tuple(r.near) for r in pairs.withColumn("near", likeness("one", "other")).orderBy("pair").collect()]
    assert found[0] == found[4] == (1.0, 1.0) and found[2][0] < 0.05 and found[3] == (0.0, 0.0)
    assert abs(found[1][0] - 0.5) < 0.1 and found[1][1] > 0.95


def test_fingerprints_without_kept_hashes(docs_of):
    """Texts of one shingle, most of which keep none: equal texts are alike, all others not."""
    docs = fingerprints(docs_of([f"word number {i // 2}" for i in range(80)]))
    prints = [r.fingerprint for r in docs.orderBy("doc_id").collect()]
    assert prints[::2] == prints[1::2] and len(set(prints)) == 40 and 15 < sum(p.startswith("=") for p in prints[::2]) < 40
    assert {compared(a, b) for i, a in enumerate(prints[::2]) for b in prints[:2 * i:2]} == {(0.0, 0.0)}


@pytest.mark.parametrize("largest", [100, 1 << 40])
def test_top_k(spark, largest):
    """Many ties, and numbers whose products a float can't hold."""
    random_ = random.Random(largest)
    vectors = {i: [random_.randint(-2, 2) * largest for _ in range(4)] for i in range(80)}
    rows = [*vectors.items(), (80, None), (81, [1, None, 1, 1]), (82, [1, 2]), (5, vectors[5])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = top_k(table.where("id % 10 = 0 or id = 82"), table, 5).collect()
    wrap = lambda x: (x + (1 << 63)) % (1 << 64) - (1 << 63)
    want = []
    for q in range(0, 80, 10):
        scores = sorted((-wrap(sum(a * b for a, b in zip(vectors[q], v, strict=True))), i) for i, v in vectors.items() if i != q)
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == want
    assert top_k(table.where("false"), table, 5).count() == 0
