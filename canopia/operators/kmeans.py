"""K-means inside canopies: assignment, centroid update, movement and labels.

Each point first takes its nearest canopy centre (no radius limit), then the
nearest centroid *of that canopy*. Centroids are updated to the element-wise
mean of their points; a centroid that receives no point vanishes. Non-empty
centroids are numbered 1.. in lexicographic order of their coordinates.

Models are small by construction (at most k centroids), so they are collected
behind a size check and shipped with the task. Points are never shuffled to be
assigned; each iteration shuffles one partial mean per centroid and task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopia.functions.vectors import (
    MAX_CENTERS,
    CenterSet,
    array_of,
    first_diff_moved,
    l1,
    max_abs_diff,
    vector_mean_columns,
)
from canopia.operators.nearest import STEP_BITS, centroid_sums, multi_model_sums, packed_points, with_nearest
from canopia.session import collect_bounded

DEFAULT_TOL = 1e-9
MAX_ITER = 100

# Largest partial-sum table (tasks x centroids) sent to the driver; larger ones
# are first added up by Spark, with the same result.
DRIVER_MERGE_ROWS = 65_536

# Points are loose when centroids could reach them in so many steps like the last.
REACH_STEPS = 4
# Fewer points are read as fast as a part of them.
LAYER_POINTS = 1 << 18

CENTROID_SCHEMA = T.StructType(
    [
        T.StructField("centroid_id", T.IntegerType(), False),
        T.StructField("canopy_id", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("size", T.LongType(), False),
    ]
)

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("iteration", T.IntegerType(), False),
        T.StructField("centroid_id", T.IntegerType(), False),
        T.StructField("canopy_id", T.IntegerType(), False),
        T.StructField("centroid", T.ArrayType(T.DoubleType(), False), False),
        T.StructField("size", T.LongType(), False),
    ]
)


@dataclass(frozen=True)
class Model:
    """Canopy centres plus the current centroids (grouped by canopy)."""

    canopies: CenterSet
    centroids: CenterSet
    sizes: dict[int, int] = field(default_factory=dict)

    def centroid_frame(self, spark: SparkSession) -> DataFrame:
        rows = [
            (cid, grp, list(vec), int(self.sizes.get(cid, 0)))
            for cid, grp, vec in zip(self.centroids.ids, self.centroids.group, self.centroids.vectors)
        ]
        return spark.createDataFrame(rows, CENTROID_SCHEMA)


def model_from_tables(canopies: DataFrame, centroids: DataFrame, max_centers: int = 4096) -> Model:
    """Collect a stored model: canopy centres and the given centroid rows."""
    can = CenterSet.from_df(canopies, "canopy_id", "center", limit=max_centers, what="canopy table")
    rows = collect_bounded(
        centroids.select("centroid_id", "centroid", "canopy_id", "size"), max_centers, "centroid table"
    )
    cen = CenterSet.from_rows([(r[0], r[1], r[2]) for r in rows], group=True)
    return Model(can, cen, {int(r[0]): int(r[3]) for r in rows})


def model_dim(centres: CenterSet) -> int:
    if not len(centres):
        raise ValueError("the model has no centres")
    return len(centres.vectors[0])


def assign_canopy(
    points: DataFrame, canopies: CenterSet, features: str = "features", keep_features: bool = True
) -> DataFrame:
    """Add ``canopy_id`` and ``canopy_distance``: the nearest canopy centre,
    ties to the lowest canopy_id, with no radius limit."""
    return with_nearest(points, canopies, None, model_dim(canopies), features, keep_features=keep_features)


def nearest_canopy(points: DataFrame, canopies: DataFrame, block: int = MAX_CENTERS) -> DataFrame:
    """Add ``canopy_id`` and ``canopy_distance`` from a canopy table of any size.

    Ids count from 1, and each block of them is compared in turn; the points
    stay in place and carry the nearest canopy so far.
    """
    count = canopies.agg(F.max("canopy_id")).first()[0] or 0
    best = F.lit(None).cast("struct<canopy_distance:double,canopy_id:int>")
    points = points.withColumn("_best", best)
    for first in range(1, count + 1, block):
        part = canopies.where(F.col("canopy_id").between(first, first + block - 1))
        near = assign_canopy(points, CenterSet.from_df(part, "canopy_id", "center", limit=block, what="block of canopies"))
        points = near.withColumn("_best", F.least("_best", F.struct("canopy_distance", "canopy_id")))
        points = points.drop("canopy_distance", "canopy_id")
    return points.select("*", "_best.canopy_id", "_best.canopy_distance").drop("_best")


def assign_centroid(points: DataFrame, centroids: CenterSet, features: str = "features") -> DataFrame:
    """Add ``centroid_id`` and ``distance``: the nearest centroid of the row's
    canopy (ties to the lowest centroid_id); null when the canopy has none."""
    return with_nearest(points, None, centroids, model_dim(centroids), features)


def assign(points: DataFrame, model: Model, features: str = "features", keep_features: bool = True) -> DataFrame:
    """Both steps of the canopy-restricted assignment in one pass."""
    return with_nearest(
        points, model.canopies, model.centroids, model_dim(model.canopies), features, keep_features=keep_features
    )


def nearest_global(points: DataFrame, centroids: CenterSet, features: str = "features") -> DataFrame:
    """Add the nearest centroid over all canopies: ``global_centroid_id``,
    ``global_distance`` (ties to the lowest id)."""
    flat = CenterSet(centroids.ids, centroids.vectors, None)
    return with_nearest(
        points, None, flat, model_dim(centroids), features, centroid_out=("global_centroid_id", "global_distance")
    )


def update_centroids(assigned: DataFrame, dim: int, features: str = "features") -> DataFrame:
    """Element-wise mean and count of the points of each centroid.

    A centroid without points has no row. The per-coordinate ``avg`` runs as a
    partial aggregate in each task, so the shuffle carries one buffer per
    centroid and task, whatever the cluster sizes.
    """
    agg = (
        assigned.filter(F.col("centroid_id").isNotNull())
        .groupBy("centroid_id", "canopy_id")
        .agg(F.count(F.lit(1)).alias("size"), *vector_mean_columns(features, dim))
    )
    return agg.select(
        F.col("centroid_id").cast("int"),
        F.col("canopy_id").cast("int"),
        array_of("_m", dim).alias("centroid"),
        F.col("size").cast("long"),
    )


def size_exponent(points: DataFrame, features: str = "features") -> int:
    """The least power of two above every value, which sets the grid of exact sums."""
    most = F.greatest(F.array_max(features), -F.array_min(features))
    return math.frexp(points.agg(F.max(most)).first()[0] or 1.0)[1]


def merged_sums(parts: DataFrame, bound: int, dim: int, key: tuple[str, ...]) -> dict[tuple, list]:
    """``[n, sums, dist]`` per ``key`` from per-task sums, of which there are at most ``bound`` rows.

    The sums are whole numbers, so they are the same whether Spark or the
    driver adds them up; many rows are added up by Spark first.
    """
    if bound > DRIVER_MERGE_ROWS:
        named = ", ".join(key)
        dist = "sum(dist) AS dist, " if "dist" in parts.columns else ""
        sums = ", ".join(f"sum(sums[{i}])" for i in range(2 * dim))
        query = f"SELECT {named}, sum(n) AS n, {dist}array({sums}) AS sums FROM {{parts}} GROUP BY {named}"
        parts = parts.sparkSession.sql(query, parts=parts)
    rows = parts.collect()  # all tasks at once; behind a limit, Spark would start with a single one
    return added((tuple(r[c] for c in key), [r["n"], r["sums"], r["dist"] if "dist" in r.__fields__ else 0.0]) for r in rows)


def added(sums: Iterable[tuple[tuple, list]]) -> dict[tuple, list]:
    """The totals per key of ``[n, sums, dist]``."""
    found: dict[tuple, list] = {}
    for key, (n, values, dist) in sums:
        total = found.get(key, [0, [0] * len(values), 0.0])
        found[key] = [total[0] + n, [a + b for a, b in zip(total[1], values)], total[2] + dist]
    return found


def means(found: dict[tuple, list], dim: int, top: int, key: tuple[str, ...]) -> list[dict]:
    """Rows with the mean vector per ``key`` of :func:`merged_sums`."""
    out = []
    for k, (n, sums, dist) in found.items():
        whole = ((coarse << STEP_BITS) + fine for coarse, fine in zip(sums[:dim], sums[dim:]))
        mean = [math.ldexp(s / n, top - 2 * STEP_BITS) for s in whole]  # one division of exact numbers
        out.append({**dict(zip(key, k)), "size": n, "centroid": mean, "dist": dist})
    return out


def merged_means(parts: DataFrame, bound: int, dim: int, top: int, key=("centroid_id", "canopy_id")) -> list[dict]:
    """Means per ``key`` from per-task sums (see :func:`merged_sums`)."""
    return means(merged_sums(parts, bound, dim, key), dim, top, key)


def drift(old: CenterSet | None, new: CenterSet) -> float:
    """The most by which a point's distances to two centroids of its canopy can have changed against each other."""
    if old is None or (old.ids, old.group) != (new.ids, new.group):
        return math.inf
    steps: dict[int, list[float]] = {}
    for group, a, b in zip(new.group, old.vectors, new.vectors):
        steps.setdefault(group, []).append(sum(abs(x - y) for x, y in zip(a, b)))
    return max((sum(sorted(s)[-2:]) for s in steps.values()), default=0.0)


@dataclass
class _Layer:
    """Points that can have changed their centroid since ``start``, and the sums of the others below them.

    That holds while centroids have drifted by less than ``reach``.
    """

    points: DataFrame
    cached: DataFrame
    start: CenterSet | None = None
    reach: float = math.inf
    firm: dict[tuple, list] = field(default_factory=dict)
    splits_at: float = 0.0  # a reach for which at most a quarter of the points are loose


class PointLayers:
    """The packed points of a fit, read again only where their centroid can have changed.

    A point whose nearest centroid leads by more than centroids have moved
    still belongs to it. So once centroids move little, the few loose points
    are cached as a layer of their own, and the exact sums of all others are
    kept. As movements shrink, layers are split again; one that centroids have
    left too far behind is dropped, and the layer below is read instead. Every
    layer holds about a quarter of the points of the one below or fewer.
    """

    def __init__(self, cached: DataFrame, dim: int, top: int):
        self.layers = [_Layer(cached, cached)]
        self.dim, self.top = dim, top
        self.last: CenterSet | None = None

    def update(self, centroids: CenterSet, kept: list[dict]) -> list[dict]:
        """New centroids, as rows (centroid_id, canopy_id, size, centroid), for the canopies of which ``kept`` has no rows."""
        done = {r["canopy_id"] for r in kept}
        rest = [(cid, vec, int(group)) for cid, vec, group in zip(centroids.ids, centroids.vectors, centroids.group) if group not in done]
        reach, self.last = REACH_STEPS * drift(self.last, centroids), centroids
        if not rest:
            return []
        while len(self.layers) > 1 and not drift(self.layers[-1].start, centroids) < self.layers[-1].reach:
            self.layers.pop().cached.unpersist()
        layer, points = self.layers[-1], self.layers[-1].points
        if done:
            points = points.where(F.col("canopy_id").isin(sorted({group for _, _, group in rest})))
        split = reach <= layer.splits_at
        parts = centroid_sums(points, CenterSet.from_rows(rest, group=True), self.dim, self.top, reach, split)
        if split:
            parts = parts.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            new = _Layer(parts.where("points is not null").select("canopy_id", "points"), parts, centroids, reach)
            self.layers.append(new)
            parts = parts.where("points is null").drop("points")
        bound = points.rdd.getNumPartitions() * 2 * len(rest)
        found = merged_sums(parts, bound, self.dim, ("centroid_id", "canopy_id", "loose"))
        firm = [(key, total) for key, total in layer.firm.items() if key[1] not in done]
        if split:
            new.firm = added(firm + [(key[:2], total) for key, total in found.items() if not key[2]])
        else:
            count, loose = sum(t[0] for t in found.values()), sum(t[0] for key, t in found.items() if key[2])
            if count >= LAYER_POINTS and 4 * loose <= count:
                layer.splits_at = max(layer.splits_at, reach)
        return means(added(firm + [(key[:2], total) for key, total in found.items()]), self.dim, self.top, ("centroid_id", "canopy_id"))

    def unpersist(self) -> None:
        while self.layers:
            self.layers.pop().cached.unpersist()


def cluster_numbers(assigned: DataFrame, centroid_frame: DataFrame) -> DataFrame:
    """(centroid_id, cluster): centroids that receive points, numbered 1.. in
    lexicographic order of their coordinates, ties to the lowest id.

    The window sees at most one row per centroid, so its single partition is
    bounded by the model size.
    """
    used = assigned.groupBy("centroid_id").agg(F.count(F.lit(1)).alias("points"))
    order = Window.orderBy(F.col("centroid").asc(), F.col("centroid_id").asc())
    return (
        centroid_frame.join(used, "centroid_id", "left_semi")
        .select("centroid_id", F.row_number().over(order).cast("int").alias("cluster"))
    )


def label(assigned: DataFrame, centroid_frame: DataFrame) -> DataFrame:
    """Add ``cluster`` to assigned points (see :func:`cluster_numbers`)."""
    numbers = cluster_numbers(assigned, centroid_frame)
    return assigned.join(F.broadcast(numbers), "centroid_id", "left")


def label_fitted(assigned: DataFrame, result: FitResult) -> DataFrame:
    """:func:`label` for the points of a fit, which knows the centroids that receive some of them."""
    centroids = result.model.centroids
    order = sorted((vec, cid) for cid, vec in zip(centroids.ids, centroids.vectors) if cid in result.filled)
    numbers = [(cid, cluster) for cluster, (_, cid) in enumerate(order, 1)]
    numbers = assigned.sparkSession.createDataFrame(numbers, "centroid_id int, cluster int")
    return assigned.join(F.broadcast(numbers), "centroid_id", "left")


# ---------------------------------------------------------------- movement


def moved_any(new: tuple[float, ...], old: tuple[float, ...], tol: float = DEFAULT_TOL) -> bool:
    return any(abs(a - b) > tol for a, b in zip(new, old))


def moved_first_diff(new: tuple[float, ...], old: tuple[float, ...]) -> bool:
    for a, b in zip(new, old):
        if a != b:
            return abs(a - b) >= 1
    return False


def movement(old: DataFrame, new: DataFrame, dim: int, tol: float = DEFAULT_TOL) -> DataFrame:
    """Per centroid present in both tables: L1 shift, largest step and both
    movement tests (``moved_any`` with tolerance, ``moved_first_diff``)."""
    o = old.select("centroid_id", F.col("centroid").alias("_old"))
    j = new.join(o, "centroid_id")
    return j.select(
        "*",
        l1("centroid", "_old", dim).alias("shift"),
        max_abs_diff("centroid", "_old", dim).alias("max_step"),
        (max_abs_diff("centroid", "_old", dim) > F.lit(tol)).alias("moved_any"),
        first_diff_moved("centroid", "_old", dim).alias("moved_first_diff"),
    ).drop("_old")


# ---------------------------------------------------------------- fitting


@dataclass
class FitResult:
    model: Model
    iterations: int
    converged: bool
    history: list[tuple[int, int, int, list[float], int]]
    moved_per_iteration: list[int]
    filled: frozenset[int] = frozenset()  # centroids of the final model that are nearest to some point

    def history_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.history, HISTORY_SCHEMA)


def balance(points: DataFrame) -> DataFrame:
    """Spread a table that arrives in fewer partitions than the cluster has
    cores. A scan of a large table already has many partitions and is left
    alone, so this never adds a shuffle at scale."""
    spark = points.sparkSession
    target = spark.sparkContext.defaultParallelism
    if points.rdd.getNumPartitions() < target:
        return points.repartition(target)
    return points


def fit(
    points: DataFrame,
    model: Model,
    dim: int,
    max_iter: int | None = MAX_ITER,
    rule: str = "any",
    tol: float = DEFAULT_TOL,
    start_iteration: int = 0,
    on_iteration=None,
    fuse_equal: bool = False,
) -> FitResult:
    """Iterate assignment and mean update inside canopies until nothing moves.

    ``points`` carry ``features``. Their canopies are fixed for the fit: those in
    ``canopy_id``, or without that column the nearest ones of the model.
    At least one iteration runs. ``rule='any'`` counts a centroid as moved when
    a coordinate changes by more than ``tol``; ``rule='first_diff'`` applies the
    legacy test on the first differing coordinate. ``max_iter=None`` removes
    the limit. ``on_iteration(iteration, rows)`` is called with each new
    centroid set, e.g. to append it to a stored history. ``fuse_equal`` keys
    centroids by their coordinates, as a coordinate-keyed shuffle would: equal
    centroids merge into the lowest id, whatever their canopy.

    Each iteration is one Spark job over the cached points that returns at most
    one row per centroid; the loop never accumulates lineage because every
    round starts from the cached points and a literal model. A canopy whose
    centroids have not changed at all keeps its sums, so its points are read
    again only once they do; of the others, only those points are read that can
    have changed their centroid (see :class:`PointLayers`).
    """
    if rule not in ("any", "first_diff"):
        raise ValueError("rule must be 'any' or 'first_diff'")
    placed = "canopy_id" in points.columns
    points = balance(points.select("features", *(["canopy_id"] if placed else [])))
    cached = packed_points(points, dim, None if placed else model.canopies).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    layers = None
    current = model.centroids
    sizes: dict[int, int] = dict(model.sizes)
    history = []
    moved_counts = []
    iteration = start_iteration
    converged = False
    try:
        top = math.frexp(cached.agg(F.max("most")).first()[0] or 1.0)[1]
        layers = PointLayers(cached, dim, top)
        kept = []  # rows of canopies with the same centroids as in the iteration before
        while True:
            iteration += 1
            found = kept + layers.update(current, kept)
            rows = sorted(found, key=lambda r: r["centroid_id"])
            if fuse_equal:
                rows = _fuse_equal(rows)
            old, before = dict(zip(current.ids, current.vectors)), _by_canopy(current)
            moved = 0
            for r in rows:
                new_vec = tuple(float(x) for x in r["centroid"])
                prev = old[r["centroid_id"]]
                if rule == "any":
                    moved += moved_any(new_vec, prev, tol)
                else:
                    moved += moved_first_diff(new_vec, prev)
            current = CenterSet(
                tuple(int(r["centroid_id"]) for r in rows),
                tuple(tuple(float(x) for x in r["centroid"]) for r in rows),
                tuple(int(r["canopy_id"]) for r in rows),
            )
            now = _by_canopy(current)
            kept = [r for r in found if now.get(r["canopy_id"]) == before[r["canopy_id"]]]
            sizes = {int(r["centroid_id"]): int(r["size"]) for r in rows}
            step = [
                (iteration, int(r["centroid_id"]), int(r["canopy_id"]), [float(x) for x in r["centroid"]], int(r["size"]))
                for r in rows
            ]
            history.extend(step)
            moved_counts.append(moved)
            if on_iteration is not None:
                on_iteration(iteration, step)
            if moved == 0:
                converged = True
                break
            if max_iter is not None and iteration - start_iteration >= max_iter:
                break
        filled = frozenset(int(r["centroid_id"]) for r in kept + layers.update(current, kept))
    finally:
        if layers is not None:
            layers.unpersist()
        cached.unpersist()
    return FitResult(
        Model(model.canopies, current, sizes),
        iteration - start_iteration,
        converged,
        history,
        moved_counts,
        filled,
    )


def _by_canopy(centroids: CenterSet) -> dict[int, list]:
    found: dict[int, list] = {}
    for cid, group, vec in zip(centroids.ids, centroids.group, centroids.vectors):
        found.setdefault(int(group), []).append((cid, vec))
    return found


def model_rows(points: DataFrame, models: dict[int, Model], dim: int, top: int, own: str | None = None) -> list[dict]:
    """New centroids of several models as rows (model, centroid_id, canopy_id,
    size, dist, centroid), from one pass over ``points`` (see :func:`multi_model_sums`)."""
    bound = points.rdd.getNumPartitions() * max(sum(len(m.centroids) for m in models.values()), 1)
    parts = multi_model_sums(points, [(key, m.canopies, m.centroids) for key, m in models.items()], dim, top, own=own)
    return merged_means(parts, bound, dim, top, ("model", "centroid_id", "canopy_id"))


def fit_many(
    points: DataFrame,
    models: dict[int, Model],
    dim: int,
    max_iter: int = MAX_ITER,
    tol: float = DEFAULT_TOL,
    own: str | None = None,
) -> dict[int, FitResult]:
    """Fit several independent models at once (rule 'any').

    Every iteration is one job over the cached points that updates all models
    still moving; a model stops at its own first iteration without movement
    (or at ``max_iter``), exactly as it would alone. Points are assigned to
    each model's own canopies inside the kernel. With ``own``, a column of
    model keys, each model is fitted on its own rows only.
    """
    cached = balance(points.select("features", *([own] if own else []))).persist(StorageLevel.MEMORY_AND_DISK_DESER)
    current = dict(models)
    done: dict[int, FitResult] = {}
    counts = {key: 0 for key in models}
    try:
        top = size_exponent(cached) if current else 0
        while current:
            rows = model_rows(cached, current, dim, top, own)
            by_model: dict[int, list] = {}
            for r in rows:
                by_model.setdefault(int(r["model"]), []).append(r)
            for key in list(current):
                counts[key] += 1
                model = current[key]
                got = sorted(by_model.get(key, []), key=lambda r: r["centroid_id"])
                old = dict(zip(model.centroids.ids, model.centroids.vectors))
                moved = sum(moved_any(tuple(float(x) for x in r["centroid"]), old[r["centroid_id"]], tol) for r in got)
                new = Model(
                    model.canopies,
                    CenterSet(
                        tuple(int(r["centroid_id"]) for r in got),
                        tuple(tuple(float(x) for x in r["centroid"]) for r in got),
                        tuple(int(r["canopy_id"]) for r in got),
                    ),
                    {int(r["centroid_id"]): int(r["size"]) for r in got},
                )
                if moved == 0 or counts[key] >= max_iter:
                    done[key] = FitResult(new, counts[key], moved == 0, [], [])
                    del current[key]
                else:
                    current[key] = new
    finally:
        cached.unpersist()
    return done


def _fuse_equal(rows):
    seen: dict[tuple, dict] = {}
    for r in rows:
        key = tuple(float(x) for x in r["centroid"])
        if key in seen:
            seen[key]["size"] += int(r["size"])
        else:
            seen[key] = {
                "centroid_id": int(r["centroid_id"]),
                "canopy_id": int(r["canopy_id"]),
                "centroid": list(key),
                "size": int(r["size"]),
            }
    return sorted(seen.values(), key=lambda r: r["centroid_id"])


def seeds_history(model: Model, iteration: int = 0) -> list[tuple[int, int, int, list[float], int]]:
    return [
        (iteration, cid, grp, list(vec), int(model.sizes.get(cid, 0)))
        for cid, grp, vec in zip(model.centroids.ids, model.centroids.group, model.centroids.vectors)
    ]
