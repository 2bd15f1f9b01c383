"""Fits a model for every exported month and compares it with the stored one.

The months share every pass over the series: first-fit keeps their shards apart,
and each k-means iteration updates the models of all months, so the series are
read as often as the slowest month needs, however many months there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.operators.canopy import local_canopies, merge_canopies, shard_count
from canopia.operators.kmeans import FitResult, Model, assign, fit_many, model_rows, size_exponent
from canopia.plans.clustering import DEFAULT_K, DEFAULT_RADIUS, DIM, NoSurvivingCanopy, seeded_model
from canopia.plans.model_reports import stored_model
from canopia.session import job_dir
from canopia.sources.store import commit, new_version
from canopia.sources.tables import read_table, valid_points

SHARD_BITS = 32  # a month's shards are numbered from its own multiple of 2**32


def _seeded_models(series: DataFrame, sizes: list[int], k: int, radius: float) -> dict[int, Model]:
    """Canopies and seeds per month number ``own``; months in which no canopy survives have none."""
    shards = F.get(F.array(*(F.lit(shard_count(n)) for n in sizes)), F.col("own"))
    shard = F.shiftleft(F.col("own").cast("long"), SHARD_BITS) + F.pmod("point_id", shards)
    candidates = local_canopies(series.withColumn("shard", shard), radius, DIM).persist()
    models = {}
    for own, n in enumerate(sizes):
        merged = merge_canopies(candidates.where(F.shiftright("shard", SHARD_BITS) == own), radius, DIM)
        try:
            models[own] = seeded_model(merged, k, n).model
        except NoSurvivingCanopy:
            continue
    candidates.unpersist()
    return models


def _store(spark: SparkSession, months: list[str], fits: dict[int, FitResult]) -> None:
    """Store each month's canopies and final centroids, and whether the fit converged."""
    path = new_version(job_dir(spark, "monthly_refit_check"))
    centers, centroids = [], []
    for own, fit in fits.items():
        model = fit.model
        centers += [(months[own], i, list(v)) for i, v in zip(model.canopies.ids, model.canopies.vectors)]
        for i, canopy, v in zip(model.centroids.ids, model.centroids.group, model.centroids.vectors):
            centroids.append((months[own], i, canopy, list(v), model.sizes[i], fit.iterations, fit.converged))
    schema = "month string, centroid_id int, canopy_id int, centroid array<double>, size long, iterations int, converged boolean"
    spark.createDataFrame(centers, "month string, canopy_id int, center array<double>").write.parquet(f"{path}/canopies")
    spark.createDataFrame(centroids, schema).write.parquet(f"{path}/centroids")
    commit(spark, path)


def monthly_refit_check(spark: SparkSession, folder: str, k: int = DEFAULT_K, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Per month, the mean distance of its series to the stored model and to a model fitted on that month alone."""
    series = valid_points(read_table(spark, folder, "monthly_series")).select("month", F.col("series_id").alias("point_id"), "features")
    stored = assign(series, stored_model(spark, folder), keep_features=False).groupBy("month")
    months = sorted(stored.agg(F.count("*").alias("n"), F.avg("distance").alias("cost")).collect())  # one row per month
    schema = "month string, points long, stored_cost double, fresh_cost double, fresh_clusters int"
    if not months:
        return spark.createDataFrame([], schema)
    own = F.array_position(F.array(*(F.lit(r.month) for r in months)), F.col("month")).cast("int") - 1
    series = series.withColumn("own", own)
    models = _seeded_models(series, [r.n for r in months], k, radius)
    fits = fit_many(series, models, DIM, own="own") if models else {}
    _store(spark, [r.month for r in months], fits)
    rows = model_rows(series, {i: fit.model for i, fit in fits.items()}, DIM, size_exponent(series), "own") if fits else []
    out = []
    for i, r in enumerate(months):
        clusters = [x for x in rows if x["model"] == i]
        fresh = sum(x["dist"] for x in clusters) / r.n if clusters else None
        out.append((r.month, r.n, r.cost, fresh, len(clusters)))
    return spark.createDataFrame(out, schema)
