"""Fitting jobs: k-means from stored seeds, single steps, restarts and the
full clustering of the point table.

Jobs that store results write new versions below the session's work folder
(see :mod:`canopia.session`): a model (canopies, centroid history partitioned
by iteration) and the labelled points. The returned DataFrame reads the
stored version back, so a caller's action does not recompute the fit.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopia.functions.text import format_line
from canopia.functions.vectors import max_abs_diff
from canopia.operators.canopy import local_canopies, merge_canopies, with_shard
from canopia.operators.kmeans import (
    HISTORY_SCHEMA,
    MAX_ITER,
    Model,
    assign,
    fit_many,
    model_from_tables,
    model_rows,
    seeds_history,
    size_exponent,
    update_centroids,
)
from canopia.operators.seeding import allocate_centroids
from canopia.plans.clustering import (
    DEFAULT_K,
    DEFAULT_RADIUS,
    DIM,
    NoSurvivingCanopy,
    canopy_stage,
    cluster_points,
    count_points,
    fit_and_label,
    fit_summary,
    seeded_model,
)
from canopia.plans.model_reports import label_with_saved_model
from canopia.session import collect_bounded, job_dir
from canopia.sources.store import commit, new_version, publish
from canopia.sources.tables import latest_iteration, read_points, saved_canopies, saved_centroids


def _seed_model(spark: SparkSession, folder: str) -> Model:
    hist = saved_centroids(spark, folder)
    return model_from_tables(saved_canopies(spark, folder), hist.filter(F.col("iteration") == 0))


def _fit_from_seeds(spark: SparkSession, folder: str, job: str, rule: str):
    model = _seed_model(spark, folder)
    root = new_version(job_dir(spark, job))
    history = f"{root}/history"
    spark.createDataFrame(seeds_history(model), HISTORY_SCHEMA).write.partitionBy("iteration").parquet(history)
    labelled, result = fit_and_label(read_points(spark, folder), model, DIM, MAX_ITER, rule, history_path=history)
    fit_summary(spark, result).coalesce(1).write.parquet(f"{root}/final")
    commit(spark, root)
    return result, history


def fit_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Fit from the stored seeds (iteration 0) until nothing moves by more
    than 1e-9, or 100 iterations; one row per final centroid."""
    result, _ = _fit_from_seeds(spark, folder, "fit_kmeans", "any")
    return fit_summary(spark, result)


def fit_kmeans_first_diff(spark: SparkSession, folder: str) -> DataFrame:
    """The same fit, stopping by the first-differing-coordinate test."""
    result, _ = _fit_from_seeds(spark, folder, "fit_kmeans_first_diff", "first_diff")
    return fit_summary(spark, result)


def kmeans_history(spark: SparkSession, folder: str) -> DataFrame:
    """The stored per-iteration centroid history of the fit from the seeds."""
    _, history = _fit_from_seeds(spark, folder, "kmeans_history", "any")
    return spark.read.parquet(history).select(
        F.col("iteration").cast("int"), "centroid_id", "canopy_id", "centroid", "size"
    )


def kmeans_step_job(spark: SparkSession, folder: str, dim: int = DIM, tol: float = 1e-9) -> DataFrame:
    """One iteration from the latest stored centroids; the new centroids are
    appended to a copy of the history as iteration latest + 1."""
    hist = saved_centroids(spark, folder)
    last = latest_iteration(hist)
    model = model_from_tables(saved_canopies(spark, folder), last)
    latest = int(collect_bounded(hist.agg(F.max("iteration")), 1, "iteration")[0][0])
    new = update_centroids(assign(read_points(spark, folder), model), dim)
    old = last.select("centroid_id", F.col("centroid").alias("_old"))
    step = new.join(F.broadcast(old), "centroid_id").select(
        "centroid_id",
        "canopy_id",
        "centroid",
        "size",
        F.lit(latest + 1).cast("int").alias("iteration"),
        (max_abs_diff("centroid", "_old", dim) > F.lit(tol)).alias("moved"),
    )
    root = new_version(job_dir(spark, "kmeans_step_job"))
    hist.select("iteration", "centroid_id", "canopy_id", "centroid", "size").write.partitionBy("iteration").parquet(
        f"{root}/history"
    )
    step.select("iteration", "centroid_id", "canopy_id", "centroid", "size").write.mode("append").partitionBy(
        "iteration"
    ).parquet(f"{root}/history")
    stored = spark.read.parquet(f"{root}/history").filter(F.col("iteration") == latest + 1)
    result = stored.join(F.broadcast(old), "centroid_id").select(
        F.col("centroid_id").cast("int"),
        F.col("canopy_id").cast("int"),
        "centroid",
        F.col("size").cast("long"),
        F.col("iteration").cast("int"),
        (max_abs_diff("centroid", "_old", dim) > F.lit(tol)).alias("moved"),
    )
    result.agg(
        F.lit(latest + 1).cast("int").alias("iteration"),
        F.count(F.lit(1)).alias("centroids"),
        F.count_if("moved").alias("moved"),
    ).coalesce(1).write.parquet(f"{root}/summary")
    commit(spark, root)
    return result


def resume_stopped_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Continue the stored run from its last iteration until convergence (or
    iteration 100), then label every valid point."""
    hist = saved_centroids(spark, folder)
    model = model_from_tables(saved_canopies(spark, folder), latest_iteration(hist))
    latest = int(collect_bounded(hist.agg(F.max("iteration")), 1, "iteration")[0][0])
    root = new_version(job_dir(spark, "resume_stopped_fit"))
    history = f"{root}/history"
    hist.select("iteration", "centroid_id", "canopy_id", "centroid", "size").write.partitionBy("iteration").parquet(
        history
    )
    labelled, result = fit_and_label(
        read_points(spark, folder),
        model,
        DIM,
        max(MAX_ITER - latest, 1),
        "any",
        start_iteration=latest,
        history_path=history,
    )
    labelled.select("point_id", F.col("cluster").cast("int")).write.parquet(f"{root}/labelled")
    fit_summary(spark, result).coalesce(1).write.parquet(f"{root}/final")
    commit(spark, root)
    return spark.read.parquet(f"{root}/labelled")


def cluster_vector_table(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship job: canopies then k-means inside canopies over the valid
    stock vectors (k=5, radius 1200, seed 42); stores the model and labels."""
    model_root = job_dir(spark, "cluster_vector_table/model")
    run = cluster_points(read_points(spark, folder), model_root=model_root, keep_features=False)
    out = publish(
        run.labelled.select("point_id", "name", F.col("cluster").cast("int")),
        job_dir(spark, "cluster_vector_table/labelled"),
    )
    return spark.read.parquet(out)


def choose_k_by_cost(spark: SparkSession, folder: str, ks=range(1, 11), dim: int = DIM) -> DataFrame:
    """Cluster for each budget k and report clusters, L1 cost, iterations run
    and convergence. Canopies do not depend on k, so they are built once; the
    fits for all k share each pass over the points."""
    points = read_points(spark, folder)
    n = count_points(points)
    cands = local_canopies(with_shard(points.select("point_id", "features"), n), DEFAULT_RADIUS, dim, n).persist()
    try:
        merged = merge_canopies(cands, DEFAULT_RADIUS, dim)
    finally:
        cands.unpersist()
    models, out = {}, {}
    for k in ks:
        try:
            models[k] = seeded_model(merged, k, n, dim).model
        except NoSurvivingCanopy:
            out[k] = (k, 0, None, 0, False)
    fits = fit_many(points.select("features"), models, dim)
    finals = {k: r.model for k, r in fits.items()}
    if finals:
        # One more pass labels every model with its final centroids.
        rows = model_rows(points.select("features"), finals, dim, size_exponent(points))
        for k, r in fits.items():
            mine = [x for x in rows if x["model"] == k]
            out[k] = (k, len(mine), float(sum(x["dist"] for x in mine)), r.iterations, r.converged)
    out = [out[k] for k in ks]
    schema = T.StructType(
        [
            T.StructField("k", T.IntegerType()),
            T.StructField("clusters", T.IntegerType()),
            T.StructField("cost", T.DoubleType()),
            T.StructField("iterations", T.IntegerType()),
            T.StructField("converged", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def cluster_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-count of stored-model clusters against a fresh fit's clusters."""
    stored = label_with_saved_model(spark, folder).select("point_id", F.col("cluster").alias("stored_cluster"))
    fresh = cluster_vector_table(spark, folder).select("point_id", F.col("cluster").alias("new_cluster"))
    return stored.join(fresh, "point_id").groupBy("stored_cluster", "new_cluster").agg(
        F.count(F.lit(1)).cast("long").alias("points")
    )


def fit_unseeded_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Canopy k-means from random integer seeds in 0..100, drawn afresh on
    every run, so no two runs need agree."""
    draw = random.SystemRandom().randrange(1 << 62)
    points = read_points(spark, folder)
    stage = canopy_stage(points.select("point_id", "features"), DEFAULT_K, DEFAULT_RADIUS, None, draw, DIM)
    labelled, _ = fit_and_label(points, stage.model, DIM, keep_features=False)
    out = publish(
        labelled.select("point_id", "canopy_id", F.col("cluster").cast("int")),
        job_dir(spark, "fit_unseeded_clusters"),
    )
    return spark.read.parquet(out)


def cluster_with_reference_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy rules on exported text: unseeded seeds, the first-coordinate
    convergence test, centroids keyed by their coordinates (equal coordinates
    fuse) and no iteration limit; one text line per point.
    """
    from canopia.sources.vector_text import ingest_lines

    points = ingest_lines(spark, folder).select("point_id", "name", "features")
    draw = random.SystemRandom().randrange(1 << 62)
    stage = canopy_stage(points.select("point_id", "features"), DEFAULT_K, DEFAULT_RADIUS, None, draw, DIM)
    labelled, _ = fit_and_label(points, stage.model, DIM, None, "first_diff", fuse_equal=True)
    lines = labelled.select(
        "point_id", "name", F.col("cluster").cast("int"), format_line("name", "features", "cluster").alias("line")
    )
    out = publish(lines, job_dir(spark, "cluster_with_reference_rules"))
    return spark.read.parquet(out)
