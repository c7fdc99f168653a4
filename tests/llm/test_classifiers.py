"""Toxicity, quality, language and likelihood on texts made up for the tests."""

from __future__ import annotations

import math

from shoplens.llm import language, likelihood, quality, toxicity

ODD = [None, "", "   ", "1 2 3", "x"]


def test_toxicity_finds_marked_words(spark, docs_of, prose):
    """Half of the texts have one of two words that stand for insults."""
    texts = [prose(60, i) + (f" {('zzyx', 'qwurk')[i % 4 // 2]} " if i % 2 else " ") + prose(60, 900 + i) for i in range(240)]
    docs = docs_of(texts + ODD, toxicity=["clash"] * 245)
    labels = spark.createDataFrame([(i + 1, i % 2) for i in range(160)] + [(243, None)], "doc_id long, toxic int")
    rows = toxicity.toxicity(docs, toxicity.train(docs, labels)).orderBy("doc_id").collect()
    assert all((row.toxicity >= 0.5) == bool(i % 2) for i, row in enumerate(rows[160:240]))
    assert all(0 <= row.toxicity <= 1 for row in rows)


def test_quality_finds_repetition(spark, docs_of, prose):
    texts = [prose(80, i) if i % 2 else " ".join([prose(1, i)] * 80) for i in range(200)]
    docs = docs_of(texts + ODD, quality=["clash"] * 205)
    labels = spark.createDataFrame([(i + 1, i % 2) for i in range(120)], "doc_id long, quality int")
    rows = quality.quality(docs, quality.train(docs, labels)).orderBy("doc_id").collect()
    assert all((row.quality >= 0.5) == bool(i % 2) for i, row in enumerate(rows[120:200]))
    assert all(0 <= row.quality <= 1 for row in rows)


def test_without_labels_every_score_is_the_same(spark, docs_of):
    docs, labels = docs_of(["a b", None, "c"]), spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert len({r.quality for r in quality.quality(docs, quality.train(docs, labels)).collect()}) == 1
    assert len({r.toxicity for r in toxicity.toxicity(docs, toxicity.train(docs, labels)).collect()}) == 1


def phrases(sample: str, text: str) -> int:
    """Longest phrases of ``sample`` that make up ``text``."""
    count = at = 0
    while at < len(text):
        end = at + 1
        while end <= len(text) and text[at:end] in sample:
            end += 1
        at, count = max(at + 1, end - 1), count + 1
    return count


def test_phrases_of_the_automaton(prose):
    import pyarrow as pa

    from shoplens.llm.text import slices

    samples = {"one": prose(50, 1).replace("'", ""), "two": "xaxb bxba"}
    model = language.fit(samples)
    for text in (prose(12, 2).replace("'", ""), "xax bxq q", "k", "lo mi lo mi"):
        (counts,), _ = model.phrases(next(slices(pa.array([text]))))
        assert counts.tolist() == [phrases(samples[name], text) for name in ("one", "two")]


def test_phrases_of_samples_with_many_letters():
    """Texts made up of 400 and 300 different characters, of which the samples share a hundred."""
    import random

    import pyarrow as pa

    from shoplens.llm.text import slices

    draw = random.Random(1)
    letters = [chr(0x4E00 + i) for i in range(600)]
    samples = {"one": "".join(draw.choices(letters[:400], k=900)), "two": "".join(draw.choices(letters[300:], k=500)) + " ab"}
    model = language.fit(samples)
    for text in (samples["one"][50:90] + samples["two"][70:99], samples["two"][300:400], "".join(letters[290:410]), "ab" + letters[5] + " " + chr(0x9000)):
        (counts,), _ = model.phrases(next(slices(pa.array([text]))))
        assert counts.tolist() == [phrases(samples[name], text) for name in ("one", "two")]


def test_languages(docs_of, prose):
    """Two made-up languages: one is the other with its letters moved on by five."""
    moved = str.maketrans("abcdefghijklmnopqrstuvwxyz", "fghijklmnopqrstuvwxyzabcde")
    texts = [prose(40, i) if i % 2 else prose(40, i).translate(moved) for i in range(60)]
    docs = docs_of(texts + ODD, lang=[("one" if i % 2 else "two") if i < 40 else None for i in range(65)])
    rows = language.languages(docs, language.train(docs)).orderBy("doc_id").collect()
    assert [r.language for r in rows[:60]] == ["one" if i % 2 else "two" for i in range(60)]
    assert [r.language for r in rows[60:64]] == ["und"] * 4 and rows[64].language != "und"
    assert language.languages(docs, language.train(docs.where("false"))).where("language <> 'und'").count() == 0


def test_likelihood_prefers_familiar_order(docs_of):
    """A corpus of one repeated pattern: its words in another order are less likely."""
    usual, unusual = "red fox runs to the old mill " * 8, "mill the runs red old to fox " * 8
    docs = docs_of([usual] * 60 + ODD + [unusual], log_likelihood=["clash"] * 66)
    rows = likelihood.likelihoods(docs, *likelihood.train(docs)).orderBy("doc_id").collect()
    assert rows[0].n_words == rows[65].n_words == 56 and rows[0].log_likelihood > rows[65].log_likelihood
    assert [r.log_likelihood for r in rows[60:63]] == [0.0] * 3 and all(math.isfinite(r.log_likelihood) for r in rows)


def test_likelihood_counts_every_word_exactly(docs_of):
    """Without neighbours' help a word's probability is its class's times its own share; rare words' counts come from the join."""
    docs = docs_of([" ".join(f"w{i}" for i in range(3000)) + " often" * 500, "w7 w7 w8", None])
    words, others, network = likelihood.train(docs, known=1)
    assert len(words.hashes) == 1 and others.count() == 3000
    assert math.isclose(sum(math.exp(t) for t in words.totals[-likelihood.SHARED:]), 2 * 3000 + 3 + likelihood.SHARED)
    everything = likelihood.train(docs, known=5000)
    assert len(everything[0].hashes) == 3001 and everything[1].count() == 0
    seen, repeated, unseen = (r.log_likelihood for r in likelihood.likelihoods(docs_of(["w9", "w9 w9", "new"]), words, others, network).orderBy("doc_id").collect())
    assert all(map(math.isfinite, (seen, repeated, unseen))) and repeated < seen


def test_likelihood_learns_from_all_of_every_document(docs_of, prose):
    """The pattern stands only after the first thousand words of one document among many."""
    usual, unusual = "red fox runs to the old mill " * 8, "mill the runs red old to fox " * 8
    docs = docs_of([prose(5, i) for i in range(700)] + [prose(1200, 1) + " " + usual * 40])
    rows = likelihood.likelihoods(docs_of([usual, unusual]), *likelihood.train(docs, passes=5)).orderBy("doc_id").collect()
    assert rows[0].log_likelihood > rows[1].log_likelihood + 20


def test_natural_order_scores_above_shuffled_words(spark, docs_of, scratch_dir):
    """Made-up sentences: a held-out text scores above its own words in random order, and equal texts score alike."""
    import random

    from shoplens.llm.queries import pseudo_likelihood

    def sentences(seed: int) -> str:
        draw = random.Random(seed)
        words = lambda: ["".join(draw.choices("abcdefgh", k=draw.randint(2, 7))) for _ in range(draw.randint(4, 9))]
        return " ".join(" ".join(words()).capitalize() + "." for _ in range(12))

    texts = [sentences(i // 2 if i % 40 == 1 else i) for i in range(400)]
    texts[19], texts[29], texts[39], texts[49] = texts[9], None, " \n ", "x"
    docs_of(texts).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = {r.doc_id: r for r in pseudo_likelihood(spark, scratch_dir).collect()}
    assert len(rows) == 400 and rows[10][1:] == rows[20][1:]
    assert [rows[i].score for i in (30, 40)] == [rows[i].shuffled_score for i in (30, 40)] == [None, None]
    assert rows[50].score == rows[50].shuffled_score <= 0
    held_out = [r for i, r in rows.items() if i % 10 == 0 and i not in (30, 40, 50)]
    assert sum(r.score > r.shuffled_score for r in held_out) >= 0.9 * len(held_out)
    docs_of(texts).where("false").write.parquet(f"{scratch_dir}/empty/documents.parquet")
    assert pseudo_likelihood(spark, f"{scratch_dir}/empty").count() == 0
