"""Dense series: every bucket of a dashboard axis appears, empty ones as zero.

A spine is a tiny DataFrame of the expected buckets (months of a period,
hours of two days, the 22 counties...).  Its size is fixed by the period or
the vocabulary, never by the data, and the aggregate joined onto it is
filtered to the same buckets, so both sides are proven small and the join is
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def spine(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A small constant DataFrame of buckets."""
    return spark.createDataFrame(list(rows), schema)


def month_spine(spark: SparkSession, months: Sequence[date], name: str = "month") -> DataFrame:
    return spine(spark, [(m,) for m in months], f"{name} date")


def day_hour_spine(spark: SparkSession, days: Sequence[date]) -> DataFrame:
    return spine(spark, [(d, h) for d in days for h in range(24)], "day date, hour int")


def densify(aggregate: DataFrame, buckets: DataFrame, keys: Sequence[str],
            zeros: Mapping[str, object]) -> DataFrame:
    """Left-join ``aggregate`` onto ``buckets`` and fill the measures with zeros.

    ``zeros`` maps each measure column to the value of an empty bucket
    (typed like the measure).  Both sides are bounded by the bucket count.
    """
    joined = buckets.join(F.broadcast(aggregate), list(keys), "left")
    filled = []
    for name in joined.columns:
        if name in zeros:
            dtype = aggregate.schema[name].dataType
            filled.append(F.coalesce(F.col(name), F.lit(zeros[name]).cast(dtype)).alias(name))
        else:
            filled.append(F.col(name))
    return joined.select(*filled)


def numbered(spark: SparkSession, labels: Sequence[str], name: str) -> DataFrame:
    """(label, display_order) for a fixed vocabulary, numbered from 1."""
    schema = T.StructType([T.StructField(name, T.StringType()), T.StructField("display_order", T.IntegerType())])
    return spark.createDataFrame([(v, i + 1) for i, v in enumerate(labels)], schema)
