"""CSV uploads and CSV/JSON report files.

Uploaded exports are headed UTF-8 CSV files; only files with a ``.csv``
extension (any case) are read, each file being one upload.  Cells may hold
commas, quotes and line breaks, so files are parsed as multi-line CSV with
doubled quotes as the escape, and written back the same way.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.work import materialize

CSV_GLOB = "*.[cC][sS][vV]"

# Every cell in quotes and outer white space kept, so that reading a file gives back the same text.
WHOLE_CELLS = {"header": True, "encoding": "UTF-8", "escape": '"', "quoteAll": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# The same with quotes only where a cell needs them, as other programs' import forms expect.
REPORT_CELLS = WHOLE_CELLS | {"quoteAll": False}

# Writers keep an existing output (the write fails) unless the caller passes
# mode="overwrite": replacing a folder is the caller's decision.


def read_export_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    upload_column: str = "upload") -> DataFrame:
    """Read every ``.csv`` file under ``path``; ``upload_column`` holds the source file name.

    Columns are read as text and, when ``schema`` is given, cast by header
    name to its types (unreadable numbers become NULL).
    """
    raw = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
           .option("encoding", "UTF-8").option("inferSchema", False).option("pathGlobFilter", CSV_GLOB)
           .option("recursiveFileLookup", True)
           .csv(path))
    # Spreadsheet exports often start with a byte-order mark, which would stick to the first header.
    raw = raw.withColumnsRenamed({c: c.lstrip("\ufeff") for c in raw.columns if c.startswith("\ufeff")})
    raw = raw.withColumn(upload_column, F.col("_metadata.file_name"))
    if schema is None:
        return raw
    cols = [F.col(upload_column)]
    for field in schema.fields:
        if field.name == upload_column:
            continue
        c = F.col(f"`{field.name}`") if field.name in raw.columns else F.lit(None)
        cols.append(c.try_cast(field.dataType).alias(field.name) if field.dataType != T.StringType()
                    else c.cast("string").alias(field.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", labels: dict[str, str] | None = None,
              single_file: bool = False) -> None:
    """Headed UTF-8 CSV files (no index column) under the folder ``path``, one for each part of ``df``.

    ``single_file`` gathers the finished rows in one file; the work before that stays parallel.

    ``labels`` maps column names to display headers (e.g. Chinese titles).
    """
    if labels:
        df = df.withColumnsRenamed({k: v for k, v in labels.items() if k in df.columns})
    (df.repartition(1) if single_file else df).write.mode(mode).options(**REPORT_CELLS).csv(path)


def export_whole(df: DataFrame, path: str, mode: str = "errorifexists", account: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Write every row of ``df`` as CSV report files and return what they hold, checked against ``df``.

    The result has the columns and types of ``df``; empty text comes back as
    NULL.  Row count and a checksum of all cells are taken while writing and
    again from the files; if they differ, the export fails.

    Where only a small table made from these rows is wanted, ``account`` makes
    it in the same pass over the files that checks them, and it is the result.
    """
    text = df.select(*[F.col(c).cast("string").alias(c) for c in df.columns])
    cells = F.xxhash64(*[F.coalesce(F.col(c), F.lit("")) for c in df.columns])
    figures = [F.count("*").alias("records"), F.sum(cells.cast("decimal(20,0)")).alias("checksum")]
    written = Observation()
    text.observe(written, *figures).write.mode(mode).options(**WHOLE_CELLS).csv(path)
    back = df.sparkSession.read.schema(text.schema).options(multiLine=True, lineSep="\n", **WHOLE_CELLS).csv(path)
    typed = [F.nullif(F.col(f.name), F.lit("")).cast(f.dataType).alias(f.name) for f in df.schema.fields]
    read = Observation()
    result = materialize(account(back.observe(read, *figures).select(*typed))) if account else back.select(*typed)
    if account and written.get["records"] and read.get == written.get:
        return result
    # Without rows nothing is observed, and a repeated task is observed twice; so the files themselves decide.
    found = back.agg(*figures).first().asDict()
    if found != written.get:
        raise RuntimeError(f"{path} holds {found}, written were {written.get}")
    return result


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table (ingested records)."""
    df.write.mode("append").parquet(path)


def project(df: DataFrame, drop_first: int = 0, rename: dict[str, str] | None = None,
            keep: list[str] | None = None) -> DataFrame:
    """Drop the first ``drop_first`` columns, rename, then keep (and order) ``keep``."""
    out = df.select(*df.columns[drop_first:])
    if rename:
        out = out.withColumnsRenamed(rename)
    return out.select(*keep) if keep else out


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Pad and type a ragged record set to ``schema``: missing columns NULL, unreadable values NULL."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_csv_per_upload(df: DataFrame, path: str, upload_column: str, mode: str = "errorifexists") -> None:
    """One headed CSV per upload: ``<path>/<upload_column>=<id>/part-*.csv``.

    Rows are clustered by upload first, so each upload's rows are written by
    a single task into a single file.
    """
    df.repartition(upload_column).write.mode(mode).partitionBy(upload_column).options(**REPORT_CELLS).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """JSON lines, one object per row, with non-ASCII text written as UTF-8 (not escaped).

    ``single_file`` is for small dashboard results: one file, rows sorted by
    their columns in order (key columns come first) with a local sort, so no
    extra shuffle.
    """
    if single_file:
        df = df.coalesce(1).sortWithinPartitions(*df.columns)
    df.write.mode(mode).option("encoding", "UTF-8").json(path)
