"""Silhouette of clusters in L1 distance, without forming pairs of points.

The L1 distances from a point to all points of a cluster are, per coordinate, a
matter of rank: with the values of the cluster in order, running counts and sums
give the total distance at once. So every coordinate of every point becomes one
row, the rows are sorted by range over the whole cluster, and each task carries
running totals that start from those of the tasks before it. The work grows with
the number of points, coordinates and clusters, never with pairs of points.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopia.operators.nearest import ship_package
from canopia.session import work_dir


def _running_distances(clusters: int, before: dict[tuple[int, int], np.ndarray], whole: dict[int, np.ndarray]):
    """Per sorted row, its total distance to every cluster in this coordinate.

    ``before`` holds counts and sums of each cluster ahead of a partition's
    first row of a coordinate, ``whole`` those of the whole coordinate.
    """

    def run(batches):
        part, dim, done = TaskContext.get().partitionId(), None, None
        for batch in batches:
            dims = batch.column("dim").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(dims)) + 1).tolist(), len(dims)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if dims[a] != dim:
                    dim = int(dims[a])
                    done = before.get((part, dim), np.zeros((2, clusters)))
                value, slot = batch.column("value").to_numpy()[a:b], batch.column("slot").to_numpy()[a:b]
                steps = np.zeros((2, b - a, clusters))
                steps[0, np.arange(b - a), slot] = 1
                steps[1, np.arange(b - a), slot] = value
                count, total = steps.cumsum(axis=1) + done[:, None, :]
                done = np.stack([count[-1], total[-1]])
                all_count, all_total = whole[dim]
                value = value[:, None]
                distance = value * (2 * count - all_count) + all_total - 2 * total
                distance = pa.FixedSizeListArray.from_arrays(pa.array(np.maximum(distance, 0).ravel()), clusters)
                columns = [batch.column("point_id").slice(a, b - a), batch.column("slot").slice(a, b - a), distance.cast(pa.list_(pa.float64()))]
                yield pa.RecordBatch.from_arrays(columns, ["point_id", "slot", "distance"])

    return run


def silhouette(assigned: DataFrame) -> DataFrame:
    """``centroid_id, points, silhouette, misplaced`` of ``(point_id, centroid_id, features)`` rows.

    Point ids are unique. A point's silhouette is (b - a) / max(a, b), with a its mean distance to the
    other points of its cluster and b the least mean distance to those of
    another; it is 0 for a point alone in its cluster, or without another one.
    """
    spark = assigned.sparkSession
    ship_package(spark)
    work_dir(spark)  # registers the checkpoint folder
    sizes = {r[0]: r[1] for r in assigned.groupBy("centroid_id").count().collect()}  # one row per cluster of the model
    ids = sorted(sizes)
    if not ids:
        return spark.createDataFrame([], "centroid_id int, points long, silhouette double, misplaced long")
    slot = F.array_position(F.array(*map(F.lit, ids)), F.col("centroid_id")).cast("int") - 1
    rows = assigned.select("point_id", slot.alias("slot"), F.posexplode("features").alias("dim", "value"))
    rows = rows.repartitionByRange("dim", "value").sortWithinPartitions("dim", "value").checkpoint()
    parts = rows.groupBy(F.spark_partition_id().alias("part"), "dim", "slot").agg(F.count("*").alias("n"), F.sum("value").alias("total"))
    before: dict[tuple[int, int], np.ndarray] = {}
    whole: dict[int, np.ndarray] = {}
    for r in sorted(parts.collect()):  # one row per partition, coordinate and cluster in it
        done = whole.setdefault(r.dim, np.zeros((2, len(ids))))
        if (r.part, r.dim) not in before:
            before[r.part, r.dim] = done.copy()
        done[:, r.slot] += r.n, r.total
    found = rows.mapInArrow(_running_distances(len(ids), before, whole), "point_id long, slot int, distance array<double>")
    sums = [F.sum(F.get("distance", F.lit(k))).alias(f"d{k}") for k in range(len(ids))]
    found = found.groupBy("point_id", "slot").agg(*sums)
    size = F.array(*(F.lit(sizes[c]) for c in ids))
    every = F.array(*(F.col(f"d{k}") for k in range(len(ids))))
    own = F.get(size, F.col("slot"))
    a = F.get(every, F.col("slot")) / F.greatest(own - 1, F.lit(1))
    others = F.transform(F.sequence(F.lit(0), F.lit(len(ids) - 1)), lambda k: F.when(k != F.col("slot"), F.get(every, k) / F.get(size, k)))
    found = found.select("slot", own.alias("own"), a.alias("a"), F.array_min(others).alias("b"))
    most = F.greatest("a", "b")
    score = F.when((F.col("own") > 1) & F.col("b").isNotNull() & (most > 0), (F.col("b") - F.col("a")) / most).otherwise(0.0)
    found = found.select("slot", score.alias("s")).groupBy("slot")
    found = found.agg(F.count("*").alias("points"), F.avg("s").alias("silhouette"), F.count_if(F.col("s") < 0).alias("misplaced"))
    return found.select(F.get(F.array(*map(F.lit, ids)), F.col("slot")).cast("int").alias("centroid_id"), "points", "silhouette", "misplaced")
