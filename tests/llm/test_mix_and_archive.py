"""The source mix against its targets worked out step by step, and pages read back from an archive."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter

import pytest

from shoplens.llm import archive, mixing


def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Share out by weight, again and again, until no source is over twice its size."""
    weight = {name: (3, 1, 2)[i % 3] for i, name in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    full: set[str | None] = set()
    while True:
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        found = {s: 2.0 * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        over = {s for s in sizes if s not in full and found[s] > 2 * sizes[s] + 1e-9}
        if not over:
            return found
        full |= over


def test_mix(docs_of, prose):
    texts = [prose(20 + 37 * i % 300, i) for i in range(150)] + [None, "", "one", prose(3000, 8)]
    sources = [("a", "b", "c", "é", None)[min(4, i % 9)] for i in range(154)]
    sized = mixing.sized_documents(docs_of(texts, source=sources, size=["clash"] * 154))
    mix = mixing.mixture(sized, block_words=16)
    sizes, taken = Counter(), Counter()
    for text, source in zip(texts, sources, strict=True):
        sizes[source] += len((text or "").split())
    found = {r["source"]: r["target"] for r in sized.collect()}
    assert found == pytest.approx(targets(sizes))
    number = {r["source_no"]: r["source"] for r in sized.collect()}
    for row in mix.collect():
        taken[number[row["source_no"]]] += row["words"]
        taken[row["doc_id"]] += row["words"]
    assert all(abs(taken[s] - found[s]) <= 32 for s in sizes)
    assert all(taken[i + 1] <= 2 * len((t or "").split()) for i, t in enumerate(texts))
    assert sorted(mix.collect()) == sorted(mixing.mixture(sized, block_words=16).collect())


def test_passages_are_parts_of_their_documents(docs_of, prose):
    texts = [prose(100 + i, i).replace(" ", "\n", 3) for i in range(40)]
    docs = docs_of(texts, source=["a", "b"] * 20)
    rows = mixing.mixed_passages(docs, block_words=32).collect()
    assert rows and all(r["text"] in texts[r["doc_id"] - 1] for r in rows)
    words = sum(len(r["text"].split()) for r in rows)
    assert abs(words - 1.5 * sum(len(t.split()) for t in texts)) <= 64
    assert mixing.mixed_passages(docs.where("false")).count() == 0


def test_archive(spark, scratch_dir):
    rows = [(1, "https://www.Example.com/a?b=1", "<p>é\r\n\r\n</p>"), (2, "https://www.Example.com/a?b=1", "<p>é\r\n\r\n</p>"), (3, None, None), (4, "", ""),
            (5, "http://[bad", "x"), (6, "two words\nand a line", "y" * 100_000), (7, "https://www.Example.com/a?b=1", "z"), (8, "https://www.Example.com/a?b=1", "z")]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, refers_to string")
    for least, original in ((0, {1: 2, 3: 4, 7: 8}), (2, {1: 2})):
        kept = archive.write_archive(pages, os.path.join(scratch_dir, f"least-{least}"), least)
        found = archive.look_up(kept, pages).orderBy("page_id").collect()
        assert [(r.page_id, r.url, r.refers_to) for r in found] == [(i, url, original.get(i)) for i, url, _ in rows]
        for record, (_, _, html) in zip(found, rows, strict=True):
            data = (html or "").encode()
            assert (record.payload_bytes, record.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert record.payload == (None if record.record_type == "revisit" else html or "")
    assert archive.look_up(kept, spark.createDataFrame([("https://example.com/none",)], "url string")).count() == 0
    empty = archive.write_archive(pages.where("false"), os.path.join(scratch_dir, "empty"))
    assert archive.look_up(empty, pages).count() == 0
