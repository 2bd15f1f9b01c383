"""Versioned table publishing.

A job never deletes what an earlier run wrote. Each run writes a new version
folder ``<root>/v=<time>-<id>``; a version is complete once Spark's commit has
written its ``_SUCCESS`` marker, and readers always take the newest complete
version. Replacing a table is therefore atomic for readers: they see the old
version or the new one, never a mix. Old versions stay until a retention job
removes them.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.session import run_id


def new_version(root: str) -> str:
    """Path of a fresh version folder below ``root`` (not yet written)."""
    return f"{root.rstrip('/')}/v={int(time.time() * 1000):013d}-{run_id()}"


def commit(spark: SparkSession, version: str) -> None:
    """Mark ``version`` complete by writing its small ``committed`` table last."""
    spark.createDataFrame([(version, int(time.time() * 1000))], "version string, committed_ms long").coalesce(
        1
    ).write.parquet(f"{version}/committed")


def versions(spark: SparkSession, root: str) -> list[str]:
    """Complete versions below ``root`` (those with a ``committed`` table),
    oldest first."""
    try:
        marks = spark.read.parquet(f"{root.rstrip('/')}/v=*/committed").select(
            F.regexp_extract(F.input_file_name(), r"(.*/v=[^/]*)/committed/", 1).alias("v")
        )
        found = sorted({r["v"] for r in marks.collect()})
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return []
        raise
    return [v[len("file:"):] if v.startswith("file:") and not root.startswith("file:") else v for v in found]


def latest_version(spark: SparkSession, root: str) -> str:
    found = versions(spark, root)
    if not found:
        raise FileNotFoundError(f"no complete version below {root}")
    return found[-1]


def publish(df: DataFrame, root: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of the table at ``root`` and return the
    path of its data. The version becomes visible to :func:`read_latest`
    only once the data is fully written."""
    version = new_version(root)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format(fmt).save(f"{version}/data")
    commit(df.sparkSession, version)
    return f"{version}/data"


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """The newest complete version of the table at ``root``."""
    return spark.read.format(fmt).load(f"{latest_version(spark, root)}/data")
