"""Inputs that the tests of the training-data operators share."""

from __future__ import annotations

import random

import pytest

WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("n", "rt", "vel", "ska", "", "'s")]


@pytest.fixture()
def docs_of(spark):
    """A table of documents from texts, with a column whose name clashes with what operators add."""
    def made(texts, **columns):
        rows = [(i + 1, t, *(c[i] for c in columns.values())) for i, t in enumerate(texts)]
        names = "".join(f", {name} string" for name in columns)
        return spark.createDataFrame(rows, f"doc_id long, text string{names}")

    return made


@pytest.fixture()
def prose():
    """Made-up texts by length in words, always the same."""
    def text(words: int, seed: int) -> str:
        return " ".join(random.Random(seed).choices(WORDS, k=words))

    return text
