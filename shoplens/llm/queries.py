"""The operators of this subpackage applied to whole standard tables.

Every function takes a Spark session and the folder that holds the tables
``documents``, ``labels``, ``embeddings`` and ``pages`` (``<name>.parquet``) and
returns one row per document, query vector or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import archive, bpe, infill, jaccard, language, likelihood, mixing, personal, quality, topk, toxicity, whitening
from shoplens.llm.samples import fold
from shoplens.sources.tables import read_table
from shoplens.work import fresh_folder

VOCABULARY = "byte_bpe_50k.json"
"""Vocabulary file in the folder that ``TOKENIZER_DIR`` names."""


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every text's token ids and the text decoded from them, as their number and SHA-256 digests."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return bpe.encode(read_table(spark, tables_dir, "documents").select("doc_id", "text"), path, back="decoded").select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's toxicity; documents of fold 0 of 5 are held out of training."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), fold("doc_id", 5) == 0
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.toxicity(docs, model, to="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many of every document's words a mix of all sources to target weights takes."""
    sized = mixing.sized_documents(read_table(spark, tables_dir, "documents"))
    taken = mixing.mixture(sized).groupBy("source_no", "doc_id", "size").agg(F.sum("words").alias("taken"))
    return (sized.join(taken, ["source_no", "doc_id", "size"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def pseudo_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How natural every text's wording is, and how natural the same words are in random order.

    Both are means over all words of the logarithm of a word's probability given
    the words on both sides, null without words.  Documents whose id is divisible by 10 are held
    out of training.  Rounding takes away what the texts scored at the same time leave in the last digits.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = likelihood.likelihoods(docs, *likelihood.train(docs.where("doc_id % 10 <> 0")), shuffled="shuffled")
    mean = lambda total: F.when(F.col("n_words") > 0, F.round(F.col(total) / F.col("n_words"), 6))
    return scored.select("doc_id", mean("log_likelihood").alias("score"), mean("shuffled").alias("shuffled_score"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's language; documents of fold 2 of 4 are held out of training."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"), fold("doc_id", 4) == 2
    model = language.train(docs.where(~held_out))
    return (language.languages(docs.drop("lang"), model, to="lang_pred", score="score")
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's quality; documents of fold 2 of 4 are held out of training."""
    docs, held_out = read_table(spark, tables_dir, "documents").select("doc_id", "text"), fold("doc_id", 4) == 2
    model = quality.train(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    return quality.quality(docs, model, to="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best matches among all vectors for every vector whose id is divisible by 50.

    Components count as 256ths, rounded down; vectors with components that aren't finite take no part.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    vectors = (read_table(spark, tables_dir, "embeddings").where(F.forall("embedding", finite))
               .select(F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    found = topk.top_k(vectors.where(F.col("id") % 50 == 0), vectors, 5)
    return found.select("query_id", F.col("rank").cast("int"), F.col("id").alias("vec_id"), "score")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of texts that share at least nine tenths of their three-word shingles."""
    return jaccard.similar_groups(read_table(spark, tables_dir, "documents"), size=3, percent=90)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record in a WARC archive of all pages, found and read back through the archive's index."""
    pages = read_table(spark, tables_dir, "pages")
    records = archive.look_up(archive.write_archive(pages, fresh_folder(spark, "archive")), pages, payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def infill_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text rearranged to fill in its middle, and the text restored from that, as SHA-256 digests."""
    made = infill.fill_in_middle(read_table(spark, tables_dir, "documents").select("doc_id", "text"), to="made")
    return made.select("doc_id", F.col("made.n_lines").alias("n"), "made.form", "made.prefix_chars", "made.middle_chars",
                       F.sha2(F.col("made.output").cast("binary"), 256).alias("output_sha256"),
                       F.sha2(F.col("made.restored").cast("binary"), 256).alias("restored_sha256"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's values on the four main components of all distinct vectors, scaled to variance 1.

    Entries count as 256ths, rounded down; vectors with entries that aren't
    finite are left out.  A deviation beyond 64 bits is null.
    """
    vectors = (read_table(spark, tables_dir, "embeddings").where(whitening.usable("embedding"))
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    model = whitening.fit(vectors, components=4)
    explained = F.array(*(F.lit(float(v / model.total_variance)) for v in model.variances)).cast("array<double>")
    return (whitening.whiten(vectors, model, to="made").select("vec_id", "made.deviation", F.posexplode("made.whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"),
                    F.expr("try_cast(deviation as bigint)").alias("deviation"), "whitened",
                    F.get(explained, F.col("at")).alias("explained"), F.lit(model.error).cast("double").alias("identity_error")))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text's personal data: how often the rules find each kind, a digest of their spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = personal.personal_data(docs, personal.train(docs), to="found").withColumn("base", F.filter("found", lambda s: s.by_rule))
    number = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    return found.select("doc_id", *(number(kind).alias(f"n_{kind}") for kind in personal.KINDS),
                        F.sha2(written("base").cast("binary"), 256).alias("base_sha256"), written("found").alias("spans"))
