"""From raw documents to the tokens of a training mix, in five stages.

Each stage takes what its predecessor kept, written as Parquet and read again,
so a lost executor never sets back more than one stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import bpe, jaccard, language, mixing, quality
from shoplens.llm.queries import VOCABULARY
from shoplens.sources.tables import read_table
from shoplens.work import fresh_folder

LEAST_QUALITY = 0.5
"""Documents with a lower quality score go."""


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts that are null or have no letter go."""
    found = language.languages(docs, language.train(docs), to="_language", score="_evidence")
    return found.where(F.col("_language") != language.UNDETERMINED).select(*docs.columns)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality labels let expect to be good."""
    scored = quality.quality(docs, quality.train(docs, read_table(spark, sf_dir, "labels")), to="_quality")
    return scored.where(F.col("_quality") >= LEAST_QUALITY).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group of similar texts: five-word shingles, four fifths in common.

    Rows that repeat one doc_id stay or go together.
    """
    groups = jaccard.similar_groups(docs, size=5, percent=80)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The passages that a mix of the sources to their target weights takes; ``n_chars`` is the passage's length."""
    return mixing.mixed_passages(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, source, token_ids, n_tokens, intact) of each passage; ``intact``: decoding gives back its text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    tokens = bpe.encode(docs.select("doc_id", "source", "text"), path, back="decoded")
    return tokens.select("doc_id", "source", "token_ids", F.size("token_ids").cast("long").alias("n_tokens"),
                         (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("intact"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", known_language),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("source mix", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), fresh_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
