"""The clustering pipeline: canopies, quotas, seeds, k-means, labels.

``canopy_stage`` builds the canopy model of a table of valid points;
``cluster_points`` runs the whole job and, given a model folder, stores the
canopy table, every iteration's centroids (partitioned by iteration) and the
labelled points there.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopia.functions.vectors import CenterSet
from canopia.operators.canopy import local_canopies, merge_canopies, with_shard
from canopia.operators.kmeans import (
    DEFAULT_TOL,
    HISTORY_SCHEMA,
    MAX_ITER,
    FitResult,
    Model,
    assign,
    fit,
    label_fitted,
    seeds_history,
)
from canopia.operators.seeding import allocate_centroids, prune_canopies, seed_centroids
from canopia.session import collect_bounded
from canopia.sources.store import commit, new_version

DIM = 30
DEFAULT_K = 5
DEFAULT_RADIUS = 1200.0
DEFAULT_SEED = 42


@dataclass
class CanopyModel:
    """All merged canopies with raw and quota, and the seed centroids."""

    n: int
    canopies: DataFrame  # canopy_id, leader_id, center, weight, raw, quota
    seeds: DataFrame  # centroid_id, canopy_id, slot, centroid
    model: Model  # surviving canopies and their seeds


def count_points(points: DataFrame) -> int:
    n = points.count()
    if n == 0:
        raise ValueError("no valid points to cluster")
    return n


def canopy_stage(
    points: DataFrame,
    k: int = DEFAULT_K,
    radius: float = DEFAULT_RADIUS,
    merge_radius: float | None = None,
    seed: int = DEFAULT_SEED,
    dim: int = DIM,
    n: int | None = None,
) -> CanopyModel:
    """Canopies of valid ``(point_id, features)`` rows, with quotas and seeds.

    Fails when no canopy receives a centroid, as a fit would have nothing to
    start from.
    """
    if radius <= 0 or (merge_radius is not None and merge_radius <= 0):
        raise ValueError("radius must be positive")
    merge_radius = radius if merge_radius is None else merge_radius
    spark = points.sparkSession
    n = count_points(points) if n is None else n
    candidates = local_canopies(with_shard(points, n), radius, dim, n).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        merged = merge_canopies(candidates, merge_radius, dim)
    finally:
        candidates.unpersist()
    return seeded_model(merged, k, n, dim, seed)


class NoSurvivingCanopy(ValueError):
    """The budget is too small for any canopy to receive a centroid."""


def seeded_model(merged: DataFrame, k: int, n: int, dim: int = DIM, seed: int = DEFAULT_SEED) -> CanopyModel:
    """Quotas and seeds for merged canopies of ``n`` points. At most ``k`` canopies survive."""
    spark = merged.sparkSession
    canopies = allocate_centroids(merged, k, total=n)
    survivors = collect_bounded(prune_canopies(canopies), k, "table of surviving canopies")
    if not survivors:
        raise NoSurvivingCanopy(f"no canopy receives a centroid with k={k}; raise k or the radius")
    kept = spark.createDataFrame([tuple(r) for r in survivors], canopies.schema)
    seeds_df = seed_centroids(kept, dim, seed)
    srows = collect_bounded(seeds_df, k, "seed table")
    seeds = spark.createDataFrame([tuple(r) for r in srows], seeds_df.schema)
    model = Model(
        CenterSet.from_rows([(r["canopy_id"], r["center"]) for r in survivors]),
        CenterSet.from_rows([(r["centroid_id"], r["centroid"], r["canopy_id"]) for r in srows], group=True),
        {int(r["centroid_id"]): 0 for r in srows},
    )
    return CanopyModel(n, canopies, seeds, model)


@dataclass
class ClusterRun:
    labelled: DataFrame  # point_id, name, features, canopy_id, centroid_id, distance, cluster
    fit: FitResult
    stage: CanopyModel | None
    model_path: str | None


def fit_and_label(
    points: DataFrame,
    model: Model,
    dim: int = DIM,
    max_iter: int | None = MAX_ITER,
    rule: str = "any",
    tol: float = DEFAULT_TOL,
    start_iteration: int = 0,
    history_path: str | None = None,
    fuse_equal: bool = False,
    keep_features: bool = True,
) -> tuple[DataFrame, FitResult]:
    """Assign canopies once, iterate, then label with the final centroids.

    Without ``keep_features`` the labelled points come without their vectors.

    With ``history_path`` every new iteration's centroids are appended there,
    partitioned by iteration, as soon as they exist.
    """
    spark = points.sparkSession
    writer = ThreadPoolExecutor(max_workers=1)
    pending = []

    def write(rows):
        spark.createDataFrame(rows, HISTORY_SCHEMA).write.mode("append").partitionBy("iteration").parquet(history_path)

    def store(iteration, rows):
        # One ordered background writer: each iteration's centroids are stored
        # while the next iteration computes; all writes finish before returning.
        if history_path is not None:
            pending.append(writer.submit(write, rows))

    try:
        result = fit(points.select("features"), model, dim, max_iter, rule, tol, start_iteration, store, fuse_equal)
    finally:
        writer.shutdown(wait=True)
    for f in pending:
        f.result()
    return label_fitted(assign(points, result.model, keep_features=keep_features), result), result


def cluster_points(
    points: DataFrame,
    k: int = DEFAULT_K,
    radius: float = DEFAULT_RADIUS,
    merge_radius: float | None = None,
    seed: int = DEFAULT_SEED,
    max_iter: int | None = MAX_ITER,
    rule: str = "any",
    tol: float = DEFAULT_TOL,
    dim: int = DIM,
    model_root: str | None = None,
    keep_features: bool = True,
) -> ClusterRun:
    """The whole job over valid ``(point_id, name, features)`` points.

    With ``model_root`` a new model version is stored there: the surviving
    canopies and the centroid history (seeds as iteration 0), written as the fit runs.
    """
    spark = points.sparkSession
    stage = canopy_stage(points.select("point_id", "features"), k, radius, merge_radius, seed, dim)
    path = history = None
    if model_root is not None:
        path = new_version(model_root)
        prune_canopies(stage.canopies).write.mode("errorifexists").parquet(f"{path}/canopies")
        history = f"{path}/history"
        spark.createDataFrame(seeds_history(stage.model), HISTORY_SCHEMA).write.partitionBy("iteration").parquet(history)
    labelled, result = fit_and_label(points, stage.model, dim, max_iter, rule, tol, 0, history, keep_features=keep_features)
    if path is not None:
        spark.createDataFrame(
            [(result.iterations, result.converged)], "iterations int, converged boolean"
        ).coalesce(1).write.parquet(f"{path}/fit")
        commit(spark, path)
    return ClusterRun(labelled, result, stage, path)


def fit_summary(spark: SparkSession, result: FitResult) -> DataFrame:
    """One row per final centroid with size, iterations run and convergence."""
    m = result.model
    rows = [
        (cid, grp, list(vec), int(m.sizes.get(cid, 0)), result.iterations, result.converged)
        for cid, grp, vec in zip(m.centroids.ids, m.centroids.group, m.centroids.vectors)
    ]
    schema = T.StructType(
        [
            T.StructField("centroid_id", T.IntegerType()),
            T.StructField("canopy_id", T.IntegerType()),
            T.StructField("centroid", T.ArrayType(T.DoubleType())),
            T.StructField("size", T.LongType()),
            T.StructField("iterations", T.IntegerType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)
