"""Rearranged texts against cuts and orders written out plainly, and the exact way back."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from shoplens.llm import infill, queries

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb\nc\n", "a\nb\nc", "näive <\n中文 🙂\n<S\n>", "has <M> inside\nx", "a\r\nb\r\n", "same\ntwice\n", "same\ntwice\n"]


def plainly(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output) by splitting strings."""
    text = text or ""
    numbers = [int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[i:i + 8], 16) for i in (0, 8, 16, 24)]
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text):
        return n, "plain", None, None, text
    low, high = sorted(h % (n + 1) for h in numbers[:2])
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if numbers[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_every_clause_on_small_and_long_texts(spark, prose, scratch_dir):
    texts = [*TEXTS, *(prose(40, i).replace(" ", "\n" if i % 3 else " ") for i in range(40)), prose(150_000, 9).replace("ka", "\n")]
    rows = [(i * 7 - 20, t, "clash") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, form string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.infill_documents(spark, scratch_dir).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        *start, output = plainly(doc_id, text)
        assert found[doc_id] == (*start, sha256(output), sha256(text or "")), text and text[:50]
    assert {f[1] for f in found.values()} == {"plain", "psm", "spm"}


def test_share_of_rearranged_texts_and_extra_columns(docs_of):
    docs = docs_of(["a\nb\nc\n"] * 300, infill=["clash"] * 300, n_lines=["kept"] * 300)
    made = infill.fill_in_middle(docs, percent=30, spm_percent=100, marks=("[pre]", "[suf]", "[mid]"))
    assert made.columns == docs.columns
    forms = {r.form: r["count"] for r in made.groupBy(F.col("infill.form").alias("form")).count().collect()}
    assert set(forms) == {"plain", "spm"} and 50 < forms["spm"] < 130
    assert made.where("infill.restored <> text").count() == 0


def test_no_documents_and_a_null_key(spark, docs_of):
    assert infill.fill_in_middle(docs_of([])).count() == 0
    row = infill.fill_in_middle(spark.createDataFrame([(None, "a\nb")], "doc_id long, text string")).first()
    assert row.infill.restored == "a\nb"


@pytest.mark.parametrize("marks", [("", "b", "c"), ("a", "a", "c"), ("<a", "a>", "c"), ("aba", "x", "y"), ("ab", "xaby", "z")])
def test_ambiguous_sentinels_are_refused(docs_of, marks):
    with pytest.raises(ValueError, match="sentinels"):
        infill.fill_in_middle(docs_of(["a"]), marks=marks)
