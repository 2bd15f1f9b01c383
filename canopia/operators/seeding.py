"""Sharing the centroid budget among canopies, pruning and seeding.

Canopy *i* is given ``raw_i = round(weight_i / total * k)`` centroids (float32
arithmetic, half up), cut so that the running total in canopy_id order never
passes ``k``. A shortfall is not topped up, so ``k`` is an upper bound.
Canopies with quota 0 are pruned but keep their ids; their points later join
the nearest surviving canopy. Seeds are integer vectors in 0..100 drawn from a
hash, independent of where the canopy lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopia.functions.quota import capped_quota, raw_quota, seed_coordinate


def allocate_centroids(canopies: DataFrame, k: int, total: int | None = None) -> DataFrame:
    """Add ``raw`` and ``quota`` to ``(canopy_id, weight, ...)`` rows.

    ``total`` defaults to the sum of the weights. Only canopies with raw > 0
    enter the running-sum window; there are at most about 2k of them, since
    each holds at least a 1/(2k) share, so the window's single partition stays
    small however many canopies there are.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    if total is None:
        totals = canopies.agg(F.sum("weight").alias("_total"))
        with_raw = canopies.crossJoin(F.broadcast(totals))
    else:
        with_raw = canopies.withColumn("_total", F.lit(int(total)))
    with_raw = with_raw.withColumn("raw", raw_quota("weight", "_total", k)).drop("_total")
    positive = with_raw.filter(F.col("raw") > 0)
    running = Window.orderBy("canopy_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    capped = positive.withColumn("_cum", F.sum("raw").over(running)).select(
        "canopy_id", capped_quota("_cum", "raw", k).alias("quota")
    )
    return (
        with_raw.join(F.broadcast(capped), "canopy_id", "left")
        .withColumn("quota", F.coalesce("quota", F.lit(0)).cast("int"))
        .withColumn("raw", F.col("raw").cast("int"))
    )


def prune_canopies(canopies: DataFrame) -> DataFrame:
    """Keep canopies with quota > 0; ids keep their gaps."""
    return canopies.filter(F.col("quota") > 0)


def seed_centroids(canopies: DataFrame, dim: int, seed: int = 42) -> DataFrame:
    """``quota`` seed vectors per canopy: ``(centroid_id, canopy_id, slot, centroid)``.

    Coordinate i of slot s is ``md5('seed:canopy:s:i')`` mod 101 (see
    :func:`seed_coordinate`). ``centroid_id`` numbers the seeds from 1 in
    (canopy_id, slot) order. Canopies with quota 0 yield no seed.
    """
    slots = canopies.filter(F.col("quota") > 0).select(
        "canopy_id", F.explode(F.sequence(F.lit(1), F.col("quota"))).alias("slot")
    )
    vec = F.transform(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        lambda i: seed_coordinate(seed, F.col("canopy_id"), F.col("slot"), i),
    )
    order = Window.orderBy("canopy_id", "slot")
    return slots.select(
        F.row_number().over(order).cast("int").alias("centroid_id"),
        F.col("canopy_id").cast("int"),
        F.col("slot").cast("int"),
        vec.alias("centroid"),
    )
