"""Incremental member ingestion from saved member pages, as a stream.

Member pages arrive as files of ``(page_id, url, html, fetched_at)`` rows.
Each micro-batch extracts member records (the earliest fetch of a member
wins), keeps those who joined since the last full load and aren't stored
yet, and appends them to the member table.  Existing members are never
updated.  Replaying a batch after a failure appends nothing twice, because
stored ids are always excluded.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions import ts_lit
from shoplens.operators.maintenance import new_members_since
from shoplens.sources import pages as pg
from shoplens.sources.exports import append_rows
from shoplens.sources.schemas import MEMBERS, PAGES
from shoplens.streaming.hourly import path_exists

MEMBER_COLUMNS = [f.name for f in MEMBERS.fields]
EVER = date(1, 1, 1)


def ensure_table(spark: SparkSession, members_path: str) -> None:
    """Create an empty member table if none exists (appending nothing)."""
    spark.createDataFrame([], MEMBERS).write.mode("append").parquet(members_path)


def since_path(members_path: str) -> str:
    """Where the join time since which members are new is kept; the earliest of its rows counts."""
    return members_path.rstrip("/") + "_since"


def mark_since(stored: DataFrame, mark_path: str) -> None:
    """Add the newest stored join time to the marks (with no stored members, all are new)."""
    append_rows(stored.agg(F.coalesce(F.max("join_ts"), ts_lit(EVER)).alias("join_ts")), mark_path)


def members_removed(spark: SparkSession, members_path: str) -> None:
    """Let this job fetch again the members that were just removed from the end of the table."""
    if path_exists(spark, since_path(members_path)):
        mark_since(spark.read.schema(MEMBERS).parquet(members_path), since_path(members_path))


def as_members(records: DataFrame) -> DataFrame:
    """Extracted records in the member table's layout; columns a page does not show are NULL."""
    return records.select(*[F.col(c) if c in records.columns else F.lit(None).cast(MEMBERS[c].dataType).alias(c)
                            for c in MEMBER_COLUMNS])


def append_new_members(spark: SparkSession, pages: DataFrame, members_path: str) -> None:
    """Append members of ``pages`` that aren't stored and joined since the newest one that this job didn't add.

    That mark is written beside the table by the first run, and again only when
    members are removed.  So it doesn't matter how the pages are cut into files
    and runs, or in which order they come.
    """
    mark_path = since_path(members_path)
    stored = spark.read.schema(MEMBERS).parquet(members_path)
    candidates = pg.first_fetched_members(pages)
    if not path_exists(spark, mark_path):
        mark_since(stored, mark_path)
    since = spark.read.parquet(mark_path).agg(F.min(F.coalesce("join_ts", ts_lit(EVER))).alias("join_ts"))
    fresh = new_members_since(stored, candidates, since)
    append_rows(as_members(fresh), members_path)


def start_member_ingest(spark: SparkSession, source: str, members_path: str, checkpoint: str,
                        ) -> StreamingQuery:
    """Start the ingestion stream over page files that the path or pattern ``source`` names (``availableNow``)."""
    ensure_table(spark, members_path)
    stream = spark.readStream.schema(PAGES).parquet(source).where(F.col("url").contains("route=customer/customer/edit"))

    def each(batch: DataFrame, batch_id: int) -> None:
        append_new_members(spark, batch, members_path)

    return (stream.writeStream.foreachBatch(each)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
