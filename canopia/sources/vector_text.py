"""Ingest of exported series text: one point per valid line.

Each row of the line table is ``(file, line_no, line)``. Rows repeated for the
same (file, line_no), as when a chunk is loaded twice, count once. A line is
valid when it has a name and exactly ``dim`` finite numbers; other lines go to
a quarantine with the first rule they fail.

Point ids are the 0-based rank of (file, line_no) among all distinct lines,
so they are stable across runs and invalid lines leave gaps. The rank is
computed without a global single-partition window: lines are range
partitioned and sorted, each partition counts its rows, and a small table of
partition offsets turns the position within a partition into the rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopia.functions.text import line_reason, numbers, tokens
from canopia.session import work_dir
from canopia.sources.tables import DIM, read_table

ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def vector_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vector_lines")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Exported text files as ``(file, line_no, line)`` rows.

    Spark reads each file's splits in order, so the generated row id grows
    along each file; the global rank over (file, id) minus the rank of the
    file's first line gives the 1-based line number, with no per-file task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    ranked = with_rank(raw, ["file", "_row"], "_rank")
    first = ranked.groupBy("file").agg(F.min("_rank").alias("_first"))
    return ranked.join(first, "file").select(
        "file", (F.col("_rank") - F.col("_first") + 1).cast("long").alias("line_no"), "line"
    )


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no); repeated loads carry the same text."""
    return lines.select("file", "line_no", "line").dropDuplicates(["file", "line_no"])


def with_rank(df: DataFrame, order: list[str], out: str = "rank") -> DataFrame:
    """Add the 0-based rank of each row in ``order`` (keys must be unique).

    The sorted, range-partitioned table is checkpointed so that the count per
    partition and the row positions come from the same materialised data.
    """
    spark = df.sparkSession
    work_dir(spark)
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1)))
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(out, (F.col("_off") + F.col("_pos")).cast("long"))
        .drop("_pid", "_pos", "_off")
    )


def parse_lines(lines: DataFrame, dim: int = DIM) -> DataFrame:
    """Add ``name``, ``features`` and ``reason`` (null for valid lines)."""
    toks = tokens("line")
    return lines.withColumn("_tok", toks).select(
        "*",
        F.get(F.col("_tok"), 0).alias("name"),
        line_reason(F.col("_tok"), dim).alias("reason"),
    ).withColumn(
        "features", F.when(F.col("reason").isNull(), numbers(F.col("_tok")))
    ).drop("_tok")


def ingest(lines: DataFrame, dim: int = DIM, with_ids: bool = True) -> DataFrame:
    """All distinct lines parsed: file, line_no, line, name, features, reason
    and, with ``with_ids``, ``point_id``. Ranking reads its input twice, so lines are parsed after it."""
    lines = distinct_lines(lines)
    if not with_ids:
        return parse_lines(lines, dim)
    parsed = parse_lines(with_rank(lines, ["file", "line_no"], "point_id"), dim)
    return parsed.select(*(c for c in parsed.columns if c != "point_id"), "point_id")


def ingest_lines(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    """Valid points of the line table: point_id, file, line_no, name, features.

    They are parsed before the ranking stores them, so they can be read many times.
    """
    parsed = parse_lines(distinct_lines(vector_lines(spark, folder)), dim)
    return (
        with_rank(parsed, ["file", "line_no"], "point_id")
        .filter(F.col("reason").isNull())
        .select("point_id", "file", "line_no", "name", "features")
    )


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file", "line_no", "line", "reason")
