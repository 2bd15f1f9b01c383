"""Reports over a stored centroid history: movement, cost and flows.

The history holds one row per centroid and iteration (iteration 0 are the
seeds). These jobs compare consecutive iterations; the history itself is small
(at most k rows per iteration), while cost and flow reports assign every valid
point once per stored iteration in one kernel pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canopia.functions.vectors import CenterSet, first_diff_moved, l1, max_abs_diff
from canopia.operators.kmeans import DEFAULT_TOL
from canopia.operators.nearest import centroid_steps
from canopia.session import collect_bounded
from canopia.sources.tables import DIM, read_points, saved_canopies, saved_centroids


def _previous(history: DataFrame) -> DataFrame:
    """History rows shifted forward one iteration, to sit beside their successors."""
    return history.select(
        "centroid_id", (F.col("iteration") + 1).alias("iteration"), F.col("centroid").alias("_old")
    )


def count_moved(spark: SparkSession, folder: str, dim: int = DIM, tol: float = DEFAULT_TOL) -> DataFrame:
    """Per iteration t >= 1: centroids at t, ids vanished since t-1, and the
    matched ids that moved under each movement rule."""
    hist = saved_centroids(spark, folder).select("iteration", "centroid_id", "centroid")
    present = hist.select("iteration").distinct().filter(F.col("iteration") >= 1)
    cur = hist.filter(F.col("iteration") >= 1).withColumn("_here", F.lit(True))
    prev = _previous(hist)
    both = cur.join(prev, ["centroid_id", "iteration"], "full_outer")
    both = both.join(F.broadcast(present), "iteration", "left_semi")
    old = F.col("_old")
    new = F.col("centroid")
    matched = F.col("_here") & old.isNotNull()
    return both.groupBy("iteration").agg(
        F.count_if(F.col("_here").isNotNull()).cast("long").alias("centroids"),
        F.count_if(F.col("_here").isNull() & old.isNotNull()).cast("long").alias("vanished"),
        F.count_if(matched & (max_abs_diff(new, old, dim) > F.lit(tol))).cast("long").alias("moved_any"),
        F.count_if(matched & first_diff_moved(new, old, dim)).cast("long").alias("moved_first_diff"),
    ).select(F.col("iteration").cast("int"), "centroids", "vanished", "moved_any", "moved_first_diff")


def centroid_movement(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    """L1 shift and largest coordinate step of each centroid per iteration."""
    hist = saved_centroids(spark, folder)
    cur = hist.filter(F.col("iteration") >= 1)
    prev = hist.select("centroid_id", (F.col("iteration") + 1).alias("iteration"), "centroid")
    j = cur.join(prev.withColumnRenamed("centroid", "_old"), ["centroid_id", "iteration"])
    return j.select(
        F.col("centroid_id").cast("int"),
        F.col("canopy_id").cast("int"),
        F.col("iteration").cast("int"),
        l1("centroid", "_old", dim).alias("shift"),
        max_abs_diff("centroid", "_old", dim).alias("max_step"),
        F.col("size").cast("long"),
    )


def _iterations(spark: SparkSession, folder: str):
    hist = saved_centroids(spark, folder)
    rows = collect_bounded(hist.select("iteration", "centroid_id", "centroid", "canopy_id"), 1 << 16, "centroid history")
    by_iter: dict[int, list] = {}
    for r in rows:
        by_iter.setdefault(int(r["iteration"]), []).append((r["centroid_id"], r["centroid"], r["canopy_id"]))
    return {t: CenterSet.from_rows(v, group=True) for t, v in sorted(by_iter.items())}


def _steps(spark: SparkSession, folder: str, history: dict[int, CenterSet], dim: int) -> DataFrame:
    can = CenterSet.from_df(saved_canopies(spark, folder), "canopy_id", "center", what="canopy table")
    return centroid_steps(read_points(spark, folder).select("features"), can, history, dim)


def cost_by_iteration(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    """Within-canopy L1 cost of the valid points against each stored iteration."""
    history = _iterations(spark, folder)
    placed = F.col("to_centroid").isNotNull()
    sums = _steps(spark, folder, history, dim).groupBy("iteration").agg(
        F.sum(F.when(placed, F.col("n"))).alias("assigned"),
        F.sum(F.when(~placed, F.col("n"))).alias("unassigned"),
        F.sum(F.when(placed, F.col("dist"))).alias("cost"),
    )
    stored = spark.createDataFrame([(t,) for t in history], "iteration int")
    return stored.join(sums, "iteration", "left").select(
        "iteration",
        F.coalesce("assigned", F.lit(0)).cast("long").alias("assigned"),
        F.coalesce("unassigned", F.lit(0)).cast("long").alias("unassigned"),
        "cost",
        (F.col("cost") / F.col("assigned")).alias("mean_cost"),
    )


def assignment_flows(spark: SparkSession, folder: str, dim: int = DIM) -> DataFrame:
    """Points moving from one centroid to another between consecutive iterations.

    Where the iteration before is not stored, all points come from null."""
    steps = _steps(spark, folder, _iterations(spark, folder), dim).filter(F.col("iteration") >= 1)
    return steps.groupBy("iteration", "canopy_id", "from_centroid", "to_centroid").agg(
        F.sum("n").cast("long").alias("points")
    )
