"""Reading the shop's stores.

Each store is a Parquet table (one file or a folder of files) named after
the store inside a tables folder.  A JDBC source of the same stores can be
read with :func:`read_jdbc_table`, partitioned on the load sequence so that
many executors pull ranges in parallel.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shoplens.sources.schemas import RAW_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of a store inside a tables folder: ``<dir>/<name>.parquet``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def table_files(tables_dir: str, name: str) -> str:
    """A pattern for a table's own path, for streams: it matches a single file as well as a folder of part files."""
    return f"{table_path(tables_dir, name)[:-1]}[t]"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a raw store with its declared schema (no inference)."""
    reader = spark.read
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    return reader.parquet(table_path(tables_dir, name))


def read_jdbc_table(spark: SparkSession, url: str, table: str, seq_column: str,
                    lower: int, upper: int, partitions: int, properties: dict | None = None) -> DataFrame:
    """Read a store from a relational database in ``partitions`` parallel ranges of ``seq_column``."""
    return spark.read.jdbc(url, table, column=seq_column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=properties or {})
