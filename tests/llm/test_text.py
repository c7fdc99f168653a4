"""Word hashes and shingles against plain Python."""

from __future__ import annotations

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoplens.llm import text


def plain(value: str | None, size: int) -> list[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or ""))
    return [tuple(words[i:i + size]) for i in range(len(words) - size + 1)] or ([tuple(words)] if words else [])


@pytest.mark.parametrize("piece", [8, text.PIECE_BYTES])
def test_shingles(monkeypatch, piece):
    """Also where texts are cut into tiny pieces, so that words are longer than a piece."""
    monkeypatch.setattr(text, "PIECE_BYTES", piece)
    name, meaning = {}, {}

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.none() | st.text(alphabet="aAb \né\x0b", max_size=40), max_size=6), st.integers(1, 5))
    def check(texts, size):
        row = 0
        for part in text.slices(pa.array(texts, pa.string()), limit=30):
            values, at = text.shingles(*text.word_hashes(*text.utf8(part), lower=True), size)
            unique, begin = text.distinct(values, at)
            for i in range(len(part)):
                want, got = plain(texts[row], size), values[at[i]:at[i + 1]].tolist()
                assert len(got) == len(want)
                for one, other in zip(got, want, strict=True):
                    assert name.setdefault((size, other), one) == one and meaning.setdefault((size, one), other) == other
                assert unique[begin[i]:begin[i + 1]].tolist() == sorted(set(got))
                row += 1
        assert row == len(texts)

    check()
