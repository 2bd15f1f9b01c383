"""Reports over a stored model: its labels, cluster sizes, spread and drift.

The stored model is the canopy table plus the centroid rows of the highest
iteration of the centroid history. Every valid point takes its nearest canopy
centre, then the nearest centroid of that canopy; non-empty centroids are
numbered 1.. in lexicographic order of their coordinates.

Per-cluster statistics are hash aggregates with partial aggregation, so a
cluster holding a third of all points costs no more than a small one.
Per-cluster top-k lists use a ``row_number`` filter, which Spark runs as a
partial group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canopia.functions.vectors import CenterSet, l1
from canopia.operators.nearest import all_distances
from canopia.operators.kmeans import Model, assign, assign_canopy, label, model_from_tables, nearest_global, update_centroids
from canopia.operators.silhouette import silhouette
from canopia.session import broadcast_bounded
from canopia.sources.tables import (
    DIM,
    latest_iteration,
    read_points,
    read_table,
    saved_canopies,
    saved_centroids,
    stock_vectors,
    valid_points,
)

MODEL_ROWS = 4096

ACCURACY = 10_000


def stored_model(spark: SparkSession, folder: str) -> Model:
    """Canopies plus the centroids of the highest stored iteration."""
    return model_from_tables(saved_canopies(spark, folder), latest_iteration(saved_centroids(spark, folder)))


def assigned_points(
    spark: SparkSession,
    folder: str,
    model: Model | None = None,
    columns: tuple[str, ...] = ("point_id", "name", "features"),
    keep_features: bool = True,
) -> DataFrame:
    """Valid points with canopy_id, canopy_distance, centroid_id and distance.

    Only ``columns`` are read: the Python stage hides later projections from
    the optimiser, so the scan is pruned here.
    """
    model = model or stored_model(spark, folder)
    cols = tuple(dict.fromkeys(columns + ("features",)))
    return assign(read_points(spark, folder).select(*cols), model, keep_features=keep_features)


IDS = ("point_id",)
NAMED = ("point_id", "name")


def labelled_points(
    spark: SparkSession, folder: str, model: Model | None = None, keep_features: bool = True
) -> DataFrame:
    """Assigned points with their cluster number (see :func:`label`)."""
    model = model or stored_model(spark, folder)
    assigned = assigned_points(spark, folder, model, keep_features=keep_features)
    return label(assigned, model.centroid_frame(spark))


def label_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """The final labelling pass of every valid point against the stored model."""
    return labelled_points(spark, folder, keep_features=False).select(
        "point_id", "name", "canopy_id", "centroid_id", "cluster", "distance"
    )


def assign_canopy_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest stored canopy per valid point, with no radius limit."""
    model = stored_model(spark, folder)
    pts = read_points(spark, folder).select("point_id", "features")
    return assign_canopy(pts, model.canopies, keep_features=False).select(
        "point_id", "canopy_id", F.col("canopy_distance").alias("distance")
    )


def assign_centroid_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest in-canopy centroid per valid point."""
    return assigned_points(spark, folder, columns=IDS, keep_features=False).select(
        "point_id", "canopy_id", "centroid_id", "distance"
    )


def update_centroids_job(spark: SparkSession, folder: str) -> DataFrame:
    """Means of the points assigned to the stored seed centroids (iteration 0)."""
    seeds = saved_centroids(spark, folder).filter(F.col("iteration") == 0)
    model = model_from_tables(saved_canopies(spark, folder), seeds)
    return update_centroids(assign(read_points(spark, folder), model), DIM)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Points and distinct non-null names per cluster, with their share.

    One pass over the points: the per-centroid aggregate also tells which
    centroids are used, so the cluster numbers come from that small result.
    """
    model = stored_model(spark, folder)
    a = assigned_points(spark, folder, model, columns=NAMED, keep_features=False)
    per = a.groupBy("centroid_id", "canopy_id").agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("name").alias("names")
    )
    order = Window.orderBy(F.col("centroid").asc(), F.col("centroid_id").asc())
    numbers = (
        model.centroid_frame(spark)
        .join(per.select("centroid_id"), "centroid_id", "left_semi")
        .select("centroid_id", F.row_number().over(order).alias("cluster"))
    )
    total = F.sum("points").over(Window.partitionBy(F.lit(1)))
    return per.join(F.broadcast(numbers), "centroid_id").select(
        F.col("cluster").cast("int"),
        F.col("centroid_id").cast("int"),
        F.col("canopy_id").cast("int"),
        F.col("points").cast("long"),
        F.col("names").cast("long"),
        (F.col("points") / total).alias("share"),
    )


def cluster_dispersion(spark: SparkSession, folder: str) -> DataFrame:
    """Points, total, mean and largest distance to the centroid, per centroid."""
    a = assigned_points(spark, folder, columns=IDS, keep_features=False)
    return a.groupBy("centroid_id", "canopy_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.sum("distance").alias("total"),
        F.max("distance").alias("largest"),
    ).select(
        "centroid_id",
        "canopy_id",
        F.col("points").cast("long"),
        "total",
        (F.col("total") / F.col("points")).alias("mean"),
        "largest",
    )


def _top_members(a: DataFrame, n: int, farthest: bool) -> DataFrame:
    dist = F.col("distance").desc() if farthest else F.col("distance").asc()
    w = Window.partitionBy("centroid_id").orderBy(dist, F.col("point_id").asc())
    return (
        a.select("centroid_id", "point_id", "name", "distance", F.row_number().over(w).alias("rank"))
        .filter(F.col("rank") <= n)
        .select("centroid_id", F.col("rank").cast("int"), "point_id", "name", "distance")
    )


def cluster_representatives(spark: SparkSession, folder: str) -> DataFrame:
    """The five members nearest to each centroid (ties: lowest point_id)."""
    return _top_members(assigned_points(spark, folder, columns=NAMED, keep_features=False), 5, farthest=False)


def cluster_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """The ten members farthest from each centroid (ties: lowest point_id)."""
    return _top_members(assigned_points(spark, folder, columns=NAMED, keep_features=False), 10, farthest=True)


def canopy_restriction_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Points whose in-canopy centroid is not the nearest centroid overall."""
    model = stored_model(spark, folder)
    a = nearest_global(assigned_points(spark, folder, model, columns=IDS), model.centroids)
    return a.filter(F.col("global_centroid_id") != F.col("centroid_id")).select(
        "point_id",
        "canopy_id",
        "centroid_id",
        F.col("distance").alias("restricted_distance"),
        "global_centroid_id",
        "global_distance",
    )


def _unpivot_positions(df: DataFrame, keys: list[str], fields: dict[str, str], dim: int) -> DataFrame:
    """Turn per-group columns ``<field><i>`` into one row per position p=1..dim."""
    items = F.array(
        *[
            F.struct(F.lit(i + 1).alias("p"), *[F.col(f"{src}{i}").alias(name) for name, src in fields.items()])
            for i in range(dim)
        ]
    )
    return df.select(*keys, F.explode(items).alias("_it")).select(*keys, "_it.*")


def cluster_day_profile(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    """Mean, least and greatest member value per centroid and position.

    One hash aggregate per centroid computes all positions at once, so points
    are never exploded; only the small per-centroid result is unpivoted.
    """
    a = assigned_points(spark, folder, columns=IDS)
    aggs = []
    for i in range(dim):
        v = F.get("features", i)
        aggs += [F.avg(v).alias(f"_avg{i}"), F.min(v).alias(f"_min{i}"), F.max(v).alias(f"_max{i}")]
    per = a.groupBy("centroid_id").agg(*aggs)
    out = _unpivot_positions(per, ["centroid_id"], {"mean": "_avg", "least": "_min", "greatest": "_max"}, dim)
    return out.select(F.col("centroid_id").cast("int"), F.col("p").cast("int"), "mean", "least", "greatest")


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate p50/p90/p99 of member distances per centroid (exact count,
    min and max); the quantile sketches merge across tasks like any partial
    aggregate."""
    a = assigned_points(spark, folder, columns=IDS, keep_features=False)
    per = a.groupBy("centroid_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.percentile_approx("distance", [0.5, 0.9, 0.99], ACCURACY).alias("_q"),
        F.min("distance").alias("min_distance"),
        F.max("distance").alias("max_distance"),
    )
    return per.select(
        F.col("centroid_id").cast("int"),
        F.col("points").cast("long"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
        "min_distance",
        "max_distance",
    )


def approx_cluster_medians(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    """Approximate per-position median of each cluster's members: the L1
    centre that the mean update does not give."""
    a = assigned_points(spark, folder, columns=IDS)
    aggs = [F.count(F.lit(1)).alias("points")]
    aggs += [F.percentile_approx(F.get("features", i), 0.5, ACCURACY).alias(f"_med{i}") for i in range(dim)]
    per = a.groupBy("centroid_id").agg(*aggs)
    out = _unpivot_positions(per, ["centroid_id", "points"], {"median": "_med"}, dim)
    return out.select(F.col("centroid_id").cast("int"), F.col("p").cast("int"), F.col("points").cast("long"), "median")


def approx_distinct_names(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct non-null names per centroid (HyperLogLog++)."""
    a = assigned_points(spark, folder, columns=NAMED, keep_features=False)
    return a.groupBy("centroid_id").agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.approx_count_distinct("name", 0.01).cast("long").alias("names_approx"),
    ).select(F.col("centroid_id").cast("int"), "points", "names_approx")


def name_cluster_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Names whose valid points reach two or more centroids."""
    a = assigned_points(spark, folder, columns=NAMED, keep_features=False).filter(F.col("name").isNotNull())
    per = a.groupBy("name", "centroid_id").agg(F.count(F.lit(1)).alias("n"))
    agg = per.groupBy("name").agg(
        F.sum("n").alias("points"),
        F.count(F.lit(1)).alias("centroids"),
        F.max(F.struct(F.col("n"), (-F.col("centroid_id")).alias("neg"))).alias("_top"),
    )
    return agg.filter(F.col("centroids") >= 2).select(
        "name",
        F.col("points").cast("long"),
        F.col("centroids").cast("long"),
        (-F.col("_top.neg")).cast("int").alias("top_centroid"),
        (F.col("_top.n") / F.col("points")).alias("top_share"),
    )


def centroid_distances(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    """L1 distance between every two centroids of the last stored iteration.

    The model holds at most a few thousand centroids (checked), so the pairs
    stay a small table."""
    last = latest_iteration(saved_centroids(spark, folder)).select("centroid_id", "canopy_id", "centroid")
    broadcast_bounded(last, MODEL_ROWS, "centroid table")
    a = last.alias("a")
    b = last.alias("b")
    return a.join(b, F.col("a.centroid_id") < F.col("b.centroid_id")).select(
        F.col("a.centroid_id").alias("centroid_a"),
        F.col("b.centroid_id").alias("centroid_b"),
        (F.col("a.canopy_id") == F.col("b.canopy_id")).alias("same_canopy"),
        l1(F.col("a.centroid"), F.col("b.centroid"), dim).alias("distance"),
    )


def center_distances(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    """L1 distance from every valid point to every stored canopy centre.

    The canopy table is small (checked when collected); each task pairs its
    own points with every centre, so nothing is shuffled.
    """
    can = CenterSet.from_df(saved_canopies(spark, folder), "canopy_id", "center", limit=MODEL_ROWS, what="canopy table")
    pts = read_points(spark, folder).select("point_id", "features")
    return all_distances(pts, can, dim, ["point_id"])


def nearest_to_leaders(spark: SparkSession, folder: str, n: int = 20, dim: int = DIM) -> DataFrame:
    """The twenty valid points nearest to each stored canopy centre.

    The kernel already drops pairs that cannot be among the n nearest; the
    ``row_number`` filter then runs as a partial group limit in each task, so
    only n rows per canopy and task reach the shuffle.
    """
    can = CenterSet.from_df(saved_canopies(spark, folder), "canopy_id", "center", limit=MODEL_ROWS, what="canopy table")
    points = read_points(spark, folder).select("point_id", "name", "features")
    d = all_distances(points, can, dim, ["point_id", "name"], nearest=n)
    w = Window.partitionBy("canopy_id").orderBy(F.col("distance").asc(), F.col("point_id").asc())
    return (
        d.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= n)
        .select("canopy_id", F.col("rank").cast("int"), "point_id", "name", "distance")
    )


def canopy_center_spacing(spark: SparkSession, folder: str, merge_radius: float = 1200.0, dim: int = DIM) -> DataFrame:
    """Pairwise distances of stored canopy centres and whether they are closer
    than the merge radius. The canopy table is small (checked)."""
    can = saved_canopies(spark, folder).select("canopy_id", "center")
    broadcast_bounded(can, MODEL_ROWS, "canopy table")
    a, b = can.alias("a"), can.alias("b")
    d = l1(F.col("a.center"), F.col("b.center"), dim)
    return a.join(b, F.col("a.canopy_id") < F.col("b.canopy_id")).select(
        F.col("a.canopy_id").alias("canopy_a"),
        F.col("b.canopy_id").alias("canopy_b"),
        d.alias("distance"),
        (d < F.lit(merge_radius)).alias("too_close"),
    )


def model_leader_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each stored canopy's leader still exists with its centre values.

    The point table is probed with the handful of leader ids (broadcast), so
    only matching rows leave the scan.
    """
    can = saved_canopies(spark, folder).select("canopy_id", "leader_id", "center")
    leaders = broadcast_bounded(can.select(F.col("leader_id").alias("point_id")), MODEL_ROWS, "canopy table")
    pts = (
        stock_vectors(spark, folder)
        .join(leaders, "point_id", "left_semi")
        .select(F.col("point_id").alias("leader_id"), "name", "features", F.lit(True).alias("_found"))
    )
    j = can.join(pts, "leader_id", "left")
    same = F.coalesce(F.col("features") == F.col("center"), F.lit(False))
    return j.select(
        F.col("canopy_id").cast("int"),
        "leader_id",
        F.coalesce("_found", F.lit(False)).alias("found"),
        (F.coalesce("_found", F.lit(False)) & same).alias("same_features"),
        F.col("name").alias("leader_name"),
    )


def canopy_overlap(spark: SparkSession, folder: str, radius: float = 1200.0, dim: int = DIM) -> DataFrame:
    """Valid points within ``radius`` of two or more stored canopy centres.

    Single-threshold canopies do not overlap, so such points sit on a border
    the first-fit order chose; many of them suggest the radius splits natural
    groups. One row per such point: point_id, name, in_range (centres within
    the radius), canopy_ids (ascending) and the nearest of them.

    The canopy table is broadcast (size checked); pairs beyond the radius are
    dropped before the per-point aggregate, whose partial step runs in the
    task that produced a point's pairs.
    """
    pts = read_points(spark, folder)
    can = broadcast_bounded(saved_canopies(spark, folder).select("canopy_id", "center"), MODEL_ROWS, "canopy table")
    near = pts.crossJoin(can).select(
        "point_id", "name", "canopy_id", l1("features", "center", dim).alias("distance")
    ).filter(F.col("distance") < F.lit(float(radius)))
    per = near.groupBy("point_id", "name").agg(
        F.count(F.lit(1)).alias("in_range"),
        F.array_sort(F.collect_list("canopy_id")).alias("canopy_ids"),
        F.min(F.struct("distance", "canopy_id")).alias("_best"),
    )
    return per.filter(F.col("in_range") >= 2).select(
        "point_id",
        "name",
        F.col("in_range").cast("long"),
        "canopy_ids",
        F.col("_best.canopy_id").cast("int").alias("nearest_canopy"),
        F.col("_best.distance").alias("nearest_distance"),
    )


def cluster_drift(spark: SparkSession, folder: str, before: str = "2026-02", after: str = "2026-03") -> DataFrame:
    """Per stock name, how its centroid under the stored model changes between
    two exported months; the latest valid export of a month counts."""
    series = valid_points(read_table(spark, folder, "monthly_series")).filter(F.col("name").isNotNull())
    latest = F.max_by("features", "series_id").alias("features")
    series = series.filter(F.col("month").isin(before, after)).groupBy("name", "month").agg(latest)
    placed = assign(series, stored_model(spark, folder)).select("name", "month", "features", "centroid_id")
    old, new = (
        placed.filter(F.col("month") == month).select(
            "name", F.col("centroid_id").cast("int").alias(f"{side}_centroid"), F.col("features").alias(f"_{side}")
        )
        for month, side in ((before, "from"), (after, "to"))
    )
    steps = F.zip_with("_from", "_to", lambda a, b: F.abs(a - b))
    change = (
        F.when(F.col("from_centroid").isNull(), "appeared")
        .when(F.col("to_centroid").isNull(), "vanished")
        .when(F.col("from_centroid") == F.col("to_centroid"), "same")
        .otherwise("moved")
    )
    shift = F.aggregate(steps, F.lit(0.0), lambda total, step: total + step)
    return old.join(new, "name", "full").select(
        "name", "from_centroid", "to_centroid", change.alias("change"), shift.alias("shift")
    )


def cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """How well each cluster of the stored model is separated from the others."""
    return silhouette(assigned_points(spark, folder).select("point_id", "centroid_id", "features"))
