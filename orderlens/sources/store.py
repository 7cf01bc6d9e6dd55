"""Where jobs store their tables.

Stored tables live under the shared folder the cluster names in ``spark.checkpoint.dir``, so
that every executor can read them and a lost executor costs only a recomputation of its tasks.
Each run writes into a folder of its own, and nothing here removes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class StorageNotConfigured(RuntimeError):
    """The session names no shared folder for stored tables."""


def storage_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise StorageNotConfigured(
            "set spark.checkpoint.dir to a folder every executor can reach before running jobs"
        )
    return root.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one stored table of one run."""
    return f"{storage_root(spark)}/orderlens/tables/{name}/{uuid.uuid4().hex}"


def write_parquet(
    df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the stored table, read back.

    Reading back cuts the lineage: later work on the result starts from the files rather
    than recomputing the plan. ``compression`` is a Parquet codec; by default the session's.
    """
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
