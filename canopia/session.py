"""Session-level helpers: the shared work folder and bounded collects.

Jobs that must persist intermediate tables (canopy models, centroid history,
labelled output, streaming checkpoints) write below the folder the cluster names
in ``spark.checkpoint.dir``. Only when that setting is absent, as in a local
session, is a fresh private folder created and registered.
"""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, Row, SparkSession

_WORK_LOCK = threading.Lock()


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, setting one only when unset.

    The folder is ``spark.checkpoint.dir`` (or the context's checkpoint
    folder). Without either, a private folder is created once per context
    and registered as its checkpoint folder, as suits a local session.
    """
    sc = spark.sparkContext
    with _WORK_LOCK:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not configured:
            configured = getattr(sc, "_canopia_work_dir", None)
        if not configured:
            if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
                raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
            configured = tempfile.mkdtemp(prefix="canopia-")
            sc._canopia_work_dir = configured
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """Stable location of one job's outputs below the work folder."""
    return f"{work_dir(spark)}/canopia/{job}"


def run_id() -> str:
    return uuid.uuid4().hex[:12]


def collect_bounded(df: DataFrame, limit: int, what: str) -> list[Row]:
    """Collect a table that must stay small, failing loudly when it is not.

    Models (canopies, centroids) are the only data that reach the driver; this
    check makes that size bound explicit instead of assumed.
    """
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"{what} has more than {limit} rows; it is too large to broadcast "
            "(raise the radius or lower k)"
        )
    return rows


def broadcast_bounded(df: DataFrame, limit: int, what: str) -> DataFrame:
    """``broadcast(df)`` after checking that ``df`` has at most ``limit`` rows.

    Used for model tables (canopies, centroids) whose size does not grow with
    the data; the check turns an unexpectedly large table into a clear error
    instead of an executor running out of memory.
    """
    from pyspark.sql import functions as F

    n = df.limit(limit + 1).count()
    if n > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is too large to broadcast")
    return F.broadcast(df)
