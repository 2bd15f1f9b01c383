"""Storing, loading, validating and publishing models and their labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.functions.vectors import finite_vector
from canopia.plans.model_reports import MODEL_ROWS, labelled_points
from canopia.session import broadcast_bounded, job_dir
from canopia.sources.store import commit, latest_version, new_version, publish, versions
from canopia.sources.tables import DIM, latest_iteration, saved_canopies, saved_centroids


def validate_model(canopies: DataFrame, history: DataFrame, dim: int = DIM) -> None:
    """Fail when the model is broken: unknown canopy ids, a canopy without a
    centroid in the last iteration, vectors that are not ``dim`` finite
    values, or a (centroid_id, iteration) that repeats. All checks are one
    aggregate each over the (small) model tables."""
    problems = []
    orphans = history.join(canopies.select("canopy_id"), "canopy_id", "left_anti").limit(1).count()
    if orphans:
        problems.append("a centroid refers to a canopy that does not exist")
    last = latest_iteration(history)
    empty = canopies.join(last.select("canopy_id"), "canopy_id", "left_anti").limit(1).count()
    if empty:
        problems.append("a canopy has no centroid in the last iteration")
    bad_center = canopies.filter(~finite_vector("center", dim)).limit(1).count()
    bad_centroid = history.filter(~finite_vector("centroid", dim)).limit(1).count()
    if bad_center or bad_centroid:
        problems.append(f"a center or centroid does not hold exactly {dim} finite values")
    repeats = history.groupBy("centroid_id", "iteration").count().filter(F.col("count") > 1).limit(1).count()
    if repeats:
        problems.append("(centroid_id, iteration) repeats")
    if problems:
        raise ValueError("invalid model: " + "; ".join(problems))


def load_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the stored model and return its last iteration's centroids
    with their canopies."""
    can = saved_canopies(spark, folder)
    hist = saved_centroids(spark, folder)
    validate_model(can, hist)
    last = latest_iteration(hist)
    small = broadcast_bounded(can.select("canopy_id", "leader_id", "center", "quota"), MODEL_ROWS, "canopy table")
    return last.join(small, "canopy_id").select(
        F.col("centroid_id").cast("int"),
        F.col("canopy_id").cast("int"),
        "leader_id",
        "center",
        "quota",
        "centroid",
        F.col("size").cast("long"),
        F.col("iteration").cast("int"),
    )


def save_model(canopies: DataFrame, history: DataFrame, root: str) -> str:
    """Write a model as a new version: ``canopies/`` and ``history/`` (by
    iteration). Readers of :func:`load_model` then see only this version."""
    path = new_version(root)
    canopies.write.parquet(f"{path}/canopies")
    history.write.partitionBy("iteration").parquet(f"{path}/history")
    commit(history.sparkSession, path)
    return path


def load_model(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(canopies, history) of the newest complete model version at ``root``."""
    found = versions(spark, root)
    if not found:
        raise FileNotFoundError(f"no model below {root}")
    path = found[-1]
    return spark.read.parquet(f"{path}/canopies"), spark.read.parquet(f"{path}/history")


def save_model_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store the stored model under a new version and read it back."""
    root = job_dir(spark, "save_model_tables")
    save_model(saved_canopies(spark, folder), saved_centroids(spark, folder), root)
    can, hist = load_model(spark, root)
    small = broadcast_bounded(can.select("canopy_id", "leader_id", "quota"), MODEL_ROWS, "canopy table")
    return hist.join(small, "canopy_id", "left").select(
        F.col("iteration").cast("int"),
        F.col("centroid_id").cast("int"),
        F.col("canopy_id").cast("int"),
        "centroid",
        F.col("size").cast("long"),
        "leader_id",
        "quota",
    )


def cluster_label_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the stored model's labels as a table partitioned by cluster.
    Each run writes a new version; readers take the newest complete one."""
    lab = labelled_points(spark, folder).select(
        "point_id", "name", "features", "canopy_id", "centroid_id", F.col("cluster").cast("int")
    )
    path = publish(lab, job_dir(spark, "cluster_label_table"), partition_by=["cluster"])
    return spark.read.parquet(path).select(
        "point_id", "name", "features", "canopy_id", "centroid_id", F.col("cluster").cast("int")
    )


ASSIGNMENT_COLUMNS = ["point_id", "canopy_id", "centroid_id", "cluster"]


BUCKETS = 256


def _stored_buckets(spark: SparkSession, root: str) -> dict[int, str]:
    """Folder of each bucket in the newest version of the assignment table; at most ``BUCKETS``."""
    if not versions(spark, root):
        return {}
    return {r.bucket: r.path for r in spark.read.parquet(f"{latest_version(spark, root)}/buckets").collect()}


def read_assignments(spark: SparkSession, root: str) -> DataFrame:
    """The assignment table at ``root``, read from wherever each bucket was last written."""
    paths = sorted(_stored_buckets(spark, root).values())
    schema = "point_id long, canopy_id int, centroid_id int, cluster int"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merge_assignments_into(labels: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Upsert labels into the assignment table at ``root`` by point_id.

    New ids are inserted, changed rows updated, ids no longer present deleted.
    Ids are dealt into buckets by hash. Only buckets with a change are written
    anew; a small table of folders then names the files of every bucket, so
    those of the others stay as they are. Returns the table after the merge and
    the number of rows per action.
    """
    spark = labels.sparkSession
    old = read_assignments(spark, root).withColumn("_old", F.struct(*ASSIGNMENT_COLUMNS[1:])).select("point_id", "_old")
    new = labels.withColumn("_new", F.struct(*(F.col(c).cast("int").alias(c) for c in ASSIGNMENT_COLUMNS[1:]))).select("point_id", "_new")
    action = (
        F.when(F.col("_new").isNull(), "delete")
        .when(F.col("_old").isNull(), "insert")
        .when(F.col("_old") == F.col("_new"), "unchanged")
        .otherwise("update")
    )
    bucket = F.pmod(F.xxhash64("point_id"), F.lit(BUCKETS)).cast("int")
    joined = new.join(old, "point_id", "full_outer").select("point_id", "_new", action.alias("_action"), bucket.alias("bucket"))
    version = new_version(root)
    joined.write.parquet(f"{version}/changes")
    joined = spark.read.parquet(f"{version}/changes")
    changed = [r.bucket for r in joined.where("_action != 'unchanged'").select("bucket").distinct().collect()]
    if changed:
        rows = joined.where(F.col("bucket").isin(changed) & (F.col("_action") != "delete")).select("point_id", "_new.*", "bucket")
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{version}/data")
        filled = {r.bucket for r in rows.select("bucket").distinct().collect()}
        kept = {b: path for b, path in _stored_buckets(spark, root).items() if b not in changed}
        places = kept | {b: f"{version}/data/bucket={b}" for b in filled}
        spark.createDataFrame(sorted(places.items()), "bucket int, path string").coalesce(1).write.parquet(f"{version}/buckets")
        commit(spark, version)
    return read_assignments(spark, root), joined.groupBy("_action").count()


def merge_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the stored model's labels into the standing assignment table."""
    labels = labelled_points(spark, folder, keep_features=False)
    table, _ = merge_assignments_into(labels, f"{job_dir(spark, 'merge_assignments')}/table")
    return table
