"""Folds by document id and bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a document: ``crc32`` of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, seed: int = 0) -> DataFrame:
    """(doc_id, text, label) of at most ``per_class`` documents for each of the labels 0 and 1.

    Ids are drawn first, in the order of a hash, so that only the drawn
    documents' texts are kept from the scan.  ``2 * per_class`` bounds the
    side that is broadcast.  Rows with any other label or none don't count.
    """
    ids = labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
    drawn = None
    for value in (0, 1):
        one = ids.where(F.col("_label") == value).orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(per_class)
        drawn = one if drawn is None else drawn.unionByName(one)
    return (docs.select("doc_id", "text").join(F.broadcast(drawn.distinct()), F.col("doc_id") == F.col("_id"))
            .select("doc_id", "text", F.col("_label").alias("label")))
