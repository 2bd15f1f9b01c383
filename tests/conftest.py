"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable. The session has no configured checkpoint folder, so the
tests give it a fresh one of their own.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="canopia-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("canopia-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dirs(root: str) -> list[str]:
    """The smallest scale and the copy with nulls, repeats and odd rows."""
    return [os.path.join(root, "sf0.001"), os.path.join(root, "odd")]


def normalise(value):
    if isinstance(value, float):
        return value
    if isinstance(value, (list, tuple)):
        return [normalise(v) for v in value]
    if hasattr(value, "asDict"):
        return {k: normalise(v) for k, v in value.asDict().items()}
    return value


def close(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(close(x, y, rel) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b) if a is not None and b is not None else a is b
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    if hasattr(a, "__float__") and hasattr(b, "__float__") and not isinstance(a, str):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
    return a == b


def sort_key(row):
    def one(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if isinstance(v, list):
            return (2, str([f"{x:.6e}" if isinstance(x, float) else x for x in v]))
        return (3, str(v))

    return tuple(one(v) for v in row)


def assert_same_rows(got: list, want: list, rel: float = 1e-9) -> None:
    got = sorted((tuple(normalise(v) for v in r) for r in got), key=sort_key)
    want = sorted((tuple(normalise(v) for v in r) for r in want), key=sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(close(x, y, rel) for x, y in zip(g, w)), f"{g} != {w}"
