"""Where jobs keep intermediate data: the cluster's shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared ``spark.checkpoint.dir``, also registered as the checkpoint folder.

    Only when the setting is unset and Spark runs in local mode (tests, a
    laptop) is a fresh private folder created for it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        conf_dir = tempfile.mkdtemp(prefix="shoplens-")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir()


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under :func:`work_root` for one run of a job."""
    root = work_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    if "://" in root:
        return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"
    os.makedirs(root, exist_ok=True)
    return tempfile.mkdtemp(prefix=f"{label}-", dir=root)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder as Parquet; each later use reads only the columns that it needs."""
    path = f"{fresh_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back (lineage cut).

    Every later use sees exactly the same rows in the same partitions, which
    a recomputation under adaptive execution does not promise.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)
