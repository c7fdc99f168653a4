"""Token ids against the tokenizers library, and the way back."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from shoplens.llm import bpe

TEXTS = [None, "", " ", "the cat's  hat\n\n ", "1234 + x_y", "naïve 中文 🙂", "<|endoftext|>a<|endoftext|>", "\x00\x1c\x85", "a" * 3000, "ab" * 700 + " " * 50]


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    return os.path.join(folder, "byte_bpe_50k.json") if folder else pytest.skip("TOKENIZER_DIR is not set")


@pytest.mark.parametrize("part", [40, bpe.PART_CHARS])
def test_ids_and_text(docs_of, vocabulary, prose, part, monkeypatch):
    monkeypatch.setattr(bpe, "PART_CHARS", part)
    texts = [*TEXTS, prose(400, 1), prose(400, 1)]
    docs = docs_of(texts, token_ids=["clash"] * len(texts))
    rows = bpe.decode(bpe.encode(docs, vocabulary, back="back"), vocabulary).orderBy("doc_id").collect()
    known = Tokenizer.from_file(vocabulary)
    for text, row in zip(texts, rows, strict=True):
        assert row.token_ids == known.encode(text or "", add_special_tokens=False).ids
        assert row.decoded == row.back == (text or "") and row.text == text


def test_no_documents(docs_of, vocabulary):
    assert bpe.decode(bpe.encode(docs_of([]), vocabulary), vocabulary).count() == 0
