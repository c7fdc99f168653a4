"""The stages of the corpus pipeline on small tables made up for the test, one of them empty."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("number", [0, 60])
def test_stages(spark, prose, scratch_dir, number):
    texts = [(i, prose(80, i) if i % 3 else " ".join(["again"] * 80)) for i in range(number)]
    texts += [(number + i, text) for i, text in enumerate((None, "", " ", "12 34", prose(80, 1)))] if number else []
    docs = spark.createDataFrame([(i, t, "one" if i % 2 else None, f"s{i % 2}", 0) for i, t in texts],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(number)], "doc_id long, quality int").write.parquet(
        os.path.join(scratch_dir, "labels.parquet"))
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert all(r["intact"] and r["n_tokens"] == len(r["token_ids"]) for r in rows)
    assert {r["doc_id"] for r in rows} <= {i for i in range(number) if i % 3}
    assert bool(rows) == bool(number)
