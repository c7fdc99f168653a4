"""Texts rearranged so that a model learns to fill in a missing middle.

A text is cut at two line ends into prefix, middle and suffix.  Sentinels are
inserted before the three blocks in one byte buffer, and neighbouring blocks
change places by a rotation: each is reversed, then both together.  The same
rotation the other way round gives back the text, byte for byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shoplens.llm.text import in_small_batches, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"

MADE = pa.struct([("n_lines", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()),
                  ("output", pa.string()), ("restored", pa.string())])


def rotate(buffer: bytearray, start: int, cut: int, end: int) -> None:
    """Let ``buffer[start:cut]`` and ``buffer[cut:end]`` change places within the buffer."""
    for a, b in ((start, cut), (cut, end), (start, end)):
        buffer[a:b] = buffer[a:b][::-1]


def line_cut(text: bytes, lines: int) -> int:
    """Where the first ``lines`` lines of a text end."""
    at = 0
    for _ in range(lines):
        at = text.find(b"\n", at) + 1 or len(text)
    return at


def arrange(text: bytes, cuts: tuple[int, int], form: str, marks: tuple[bytes, bytes, bytes]) -> bytearray:
    """The text's blocks, each behind its sentinel, in the order of the form."""
    prefix, suffix, middle = marks
    buffer = bytearray(text)
    buffer[cuts[1]:cuts[1]] = suffix
    buffer[cuts[0]:cuts[0]] = middle
    buffer[0:0] = prefix
    after_prefix = len(prefix) + cuts[0]
    after_middle = after_prefix + len(middle) + cuts[1] - cuts[0]
    rotate(buffer, 0 if form == SPM else after_prefix, after_middle, len(buffer))
    return buffer


def restore(output: bytes, form: str, marks: tuple[bytes, bytes, bytes]) -> bytearray:
    """The text that :func:`arrange` was given, from its result and the form alone."""
    buffer = bytearray(output)
    if form == PLAIN:
        return buffer
    prefix, suffix, middle = marks
    start = 0 if form == SPM else buffer.index(suffix)
    moved = buffer.index(prefix if form == SPM else middle) - start
    rotate(buffer, start, start + moved, len(buffer))
    for mark in (suffix, middle, prefix):
        at = buffer.rindex(mark)
        del buffer[at:at + len(mark)]
    return buffer


def overlap(one: bytes, other: bytes) -> bool:
    """Whether ``one`` can end with the beginning of ``other``, so that a sentinel could be read across a seam."""
    return any(one.endswith(other[:i]) for i in range(1, len(other)))


def fill_in_middle(docs: DataFrame, key: str = "doc_id", text: str = "text", to: str = "infill", seed: int = 7,
                   percent: int = 100, spm_percent: int = 50, marks: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> DataFrame:
    """``docs`` with a struct column ``to``: n_lines, form, prefix_chars, middle_chars, output and restored.

    ``percent`` of the texts are rearranged, ``spm_percent`` of these with the
    suffix first.  Four numbers drawn from ``seed`` and the row's ``key``
    (SHA-256) choose both cuts, whether and how, so a rerun gives the same, and
    rows that repeat a key and text have equal results.  ``marks`` are the
    sentinels of prefix, suffix and middle.  ``restored`` is the text rebuilt
    from ``output`` and ``form``.

    Texts that are null, empty or contain a sentinel stay as they are (null:
    empty), with form ``plain`` and no lengths.  A null key counts as empty.
    """
    tokens = tuple(m.encode() for m in marks)
    if not all(tokens) or len(set(tokens)) < 3 or any(overlap(a, b) or (a is not b and a in b) for a in tokens for b in tokens):
        raise ValueError(f"sentinels must be three different texts that do not overlap: {marks}")

    def made(row_key: str | None, row_text: str) -> tuple:
        digest = hashlib.sha256(f"{seed}:{row_key or ''}".encode()).hexdigest()
        first, second, whether, how = (int(digest[i:i + 8], 16) for i in (0, 8, 16, 24))
        raw = row_text.encode()
        lines = raw.count(b"\n") + (not raw.endswith(b"\n") and len(raw) > 0)
        if not raw or whether % 100 >= percent or any(t in raw for t in tokens):
            return lines, PLAIN, None, None, row_text, restore(raw, PLAIN, tokens).decode()
        form = SPM if how % 100 < spm_percent else PSM
        a, b = (line_cut(raw, n) for n in sorted((first % (lines + 1), second % (lines + 1))))
        output = bytes(arrange(raw, (a, b), form, tokens))
        return lines, form, len(raw[:a].decode()), len(raw[a:b].decode()), output.decode(), restore(output, form, tokens).decode()

    @F.arrow_udf(from_arrow_type(MADE))
    def arranged(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for keys, texts in batches:
            parts, at = [pa.array([], MADE)], 0
            for part in slices(texts):
                rows = [made(k, t) for k, t in zip(keys[at:at + len(part)].to_pylist(), part.to_pylist(), strict=True)]
                parts.append(pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), MADE, strict=True)], fields=list(MADE)))
                at += len(part)
            yield pa.concat_arrays(parts)

    return in_small_batches(docs).withColumn(to, arranged(F.col(f"`{key}`").cast("string"), F.col(f"`{text}`")))
