"""Arrow stages, and intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from canopia.operators.nearest import ship_package
from canopia.session import job_dir, run_id

#: Values of a table that may be sent to every task.
BROADCAST_VALUES = 1 << 19


def _give_back() -> None:
    """Return freed memory to the system, as workers stay alive between tasks and wait beside each other."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def map_batches(df: DataFrame, run, schema) -> DataFrame:
    """``mapInArrow`` with this package importable by the workers."""
    ship_package(df.sparkSession)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        _give_back()

    return df.mapInArrow(task, schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on an executor."""
    path = f"{job_dir(df.sparkSession, 'llm')}/{name}-{run_id()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_fields(df: DataFrame, ddl: str) -> StructType:
    """The schema of ``df`` followed by the given columns."""
    return StructType([*df.schema.fields, *StructType.fromDDL(ddl).fields])


def unused(df: DataFrame, name: str) -> str:
    """``name``, or the next longer one that no column of ``df`` bears."""
    while name.lower() in {column.lower() for column in df.columns}:
        name += "_"
    return name


def look_up(rows: DataFrame, facts: DataFrame, same: Column, values: Column | None = None, parts: int = 32) -> DataFrame:
    """Left join of many rows with a stored table of one row per key, without gathering a key's rows in one task.

    ``values`` counts what a row of ``facts`` holds. Up to ``BROADCAST_VALUES``
    of these go to every task; beyond that each key is split into ``parts``.
    """
    held = facts.agg(F.sum(F.lit(1) if values is None else values)).first()[0] or 0
    if held <= BROADCAST_VALUES:
        return rows.join(F.broadcast(facts), same, "left")
    part, other = unused(rows, "part"), unused(rows, "other_part")
    rows = rows.withColumn(part, F.pmod(F.monotonically_increasing_id(), F.lit(parts)))
    facts = facts.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # Spark takes the repeated facts for as small as their file, and would gather them all to broadcast them
    facts = facts.hint("merge")
    return rows.join(facts, same & (F.col(part) == F.col(other)), "left").drop(part, other)
