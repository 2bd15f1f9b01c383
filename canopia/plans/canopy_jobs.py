"""Canopy-stage jobs: radius, shard candidates, merge, quotas, sweeps."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopia.functions.quota import capped_quota, raw_quota
from canopia.operators.canopy import (
    CANDIDATE_SCHEMA,
    default_radius,
    first_fit_kernel,
    local_canopies,
    merge_canopies,
    with_shard,
)
from canopia.operators.kmeans import nearest_canopy
from canopia.operators.nearest import ship_package
from canopia.operators.seeding import allocate_centroids, prune_canopies, seed_centroids
from canopia.plans.clustering import DIM, canopy_stage, count_points
from canopia.session import collect_bounded, job_dir
from canopia.sources.store import commit, new_version
from canopia.sources.tables import read_points, saved_canopies, stock_vectors

RADIUS = 1200.0


def default_radius_job(spark: SparkSession, folder: str) -> DataFrame:
    """Shared dimension of the stock vectors and the default radius."""
    return default_radius(stock_vectors(spark, folder))


def local_canopies_job(spark: SparkSession, folder: str, radius: float = RADIUS) -> DataFrame:
    """First-fit candidates per shard of the valid stock vectors."""
    return local_canopies(read_points(spark, folder).select("point_id", "features"), radius, DIM)


def merge_canopies_job(spark: SparkSession, folder: str, radius: float = RADIUS) -> DataFrame:
    """All shards' candidates merged into numbered canopies."""
    cands = local_canopies(read_points(spark, folder).select("point_id", "features"), radius, DIM)
    cands = cands.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return merge_canopies(cands, radius, DIM)
    finally:
        cands.unpersist()


def weight_membership_gap(spark: SparkSession, folder: str, radius: float = RADIUS) -> DataFrame:
    """First-fit weight of each merged canopy against the points nearest to it."""
    canopies = merge_canopies_job(spark, folder, radius)
    near = nearest_canopy(read_points(spark, folder).select("point_id", "features"), canopies)
    members = near.groupBy("canopy_id").agg(F.count(F.lit(1)).alias("members"))
    return canopies.join(members, "canopy_id", "left").select(
        F.col("canopy_id").cast("int"),
        "leader_id",
        "weight",
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        (F.coalesce("members", F.lit(0)) - F.col("weight")).cast("long").alias("gap"),
    )


def radius_sweep(spark: SparkSession, folder: str, radii=(600.0, 900.0, 1200.0, 1500.0, 2000.0)) -> DataFrame:
    """Candidates, canopies and the largest canopy weight for several radii.

    The points are shuffled into shards and sorted once; every radius reuses
    that persisted layout, so the sweep costs one shuffle, not one per radius.
    """
    ship_package(spark)
    points = read_points(spark, folder).select("point_id", "features")
    n = count_points(points)
    layout = (
        with_shard(points, n)
        .select("point_id", "shard", "features")
        .repartition("shard")
        .sortWithinPartitions("shard", "point_id")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    out = []
    try:
        for r in radii:
            cands = layout.mapInArrow(first_fit_kernel(float(r), DIM, "point_id", None), CANDIDATE_SCHEMA)
            cands = cands.persist(StorageLevel.MEMORY_AND_DISK)
            merged = merge_canopies(cands, r, DIM)
            stats = merged.agg(F.count(F.lit(1)).alias("c"), F.max("weight").alias("w")).collect()[0]
            out.append((float(r), cands.count(), int(stats["c"]), int(stats["w"])))
            cands.unpersist()
    finally:
        layout.unpersist()
    schema = "radius double, candidates bigint, canopies bigint, largest bigint"
    return spark.createDataFrame(out, schema)


def canopy_stage_job(spark: SparkSession, folder: str) -> DataFrame:
    """The canopy-only entry point (radius 400, merge radius 1000, k 5, seed
    42): stores the surviving canopies and the seeds as iteration 0, and
    returns each seed with its canopy's leader."""
    stage = canopy_stage(read_points(spark, folder).select("point_id", "features"), 5, 400.0, 1000.0, 42, DIM)
    root = new_version(job_dir(spark, "canopy_stage_job"))
    prune_canopies(stage.canopies).write.parquet(f"{root}/canopies")
    stage.seeds.select(
        F.lit(0).cast("int").alias("iteration"), "centroid_id", "canopy_id", "centroid", F.lit(0).cast("long").alias("size")
    ).write.partitionBy("iteration").parquet(f"{root}/history")
    commit(spark, root)
    seeds = spark.read.parquet(f"{root}/history")
    can = spark.read.parquet(f"{root}/canopies").select("canopy_id", "leader_id")
    return seeds.join(F.broadcast(can), "canopy_id").select(
        F.col("centroid_id").cast("int"), F.col("canopy_id").cast("int"), "leader_id", "centroid"
    )


def allocate_centroids_job(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Quotas of the stored canopies under budget k (stored quotas ignored)."""
    can = saved_canopies(spark, folder).select("canopy_id", "weight")
    return allocate_centroids(can, k).select(
        F.col("canopy_id").cast("int"), F.col("weight").cast("long"), "raw", "quota"
    )


def prune_canopies_job(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    """Stored canopies that keep a centroid under a smaller budget."""
    can = saved_canopies(spark, folder).drop("quota")
    kept = prune_canopies(allocate_centroids(can, k))
    if not kept.limit(1).collect():
        raise ValueError(f"no canopy receives a centroid with k={k}")
    return kept.select(
        F.col("canopy_id").cast("int"), "leader_id", "center", F.col("weight").cast("long"), "quota"
    )


def seed_centroids_job(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Seeded integer starting centroids for each stored canopy's quota."""
    can = saved_canopies(spark, folder)
    dim = int(collect_bounded(can.agg(F.max(F.size("center"))), 1, "dimension")[0][0])
    return seed_centroids(can, dim, seed)


def k_sweep(spark: SparkSession, folder: str, ks=range(1, 21)) -> DataFrame:
    """Survivors, centroids handed out and largest quota per budget k."""
    can = saved_canopies(spark, folder).select("canopy_id", "weight")
    total = can.agg(F.sum("weight").alias("_total"))
    budgets = spark.createDataFrame([(k,) for k in ks], "k int")
    grid = can.crossJoin(F.broadcast(total)).crossJoin(F.broadcast(budgets))
    grid = grid.withColumn("raw", raw_quota("weight", "_total", F.col("k")))
    running = Window.partitionBy("k").orderBy("canopy_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    grid = grid.withColumn("_cum", F.sum("raw").over(running)).withColumn(
        "quota", capped_quota("_cum", "raw", F.col("k"))
    )
    per = grid.groupBy("k").agg(
        F.count_if(F.col("quota") > 0).cast("long").alias("survivors"),
        F.sum("quota").cast("long").alias("centroids"),
        F.max("quota").cast("int").alias("largest_quota"),
    )
    return budgets.join(per, "k", "left").select(
        F.col("k").cast("int"),
        F.coalesce("survivors", F.lit(0)).cast("long").alias("survivors"),
        F.coalesce("centroids", F.lit(0)).cast("long").alias("centroids"),
        F.coalesce("largest_quota", F.lit(0)).cast("int").alias("largest_quota"),
    )
