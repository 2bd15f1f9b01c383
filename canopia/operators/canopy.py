"""Canopy clustering: first-fit leaders per shard, then one merge of all shards.

First-fit is sequential by definition: scanning points in id order, a point
joins the earliest-made leader within ``radius`` (strictly below), or becomes
a leader itself. Parallelism comes from shards (``shard = point_id mod S``,
with S growing with the data so each shard holds about a million points).
Each shard is one sorted run inside a partition; the kernel streams its Arrow
batches, checks a whole batch against the existing leaders at once and walks
only the points that found none.

The merge applies the same rule to all shards' leaders in leader_id order. It
runs in rounds: the lowest B open candidates are resolved at once, and every
other candidate in range of one of the new canopies is settled by a narrow pass.
Because every canopy found so far was created by a candidate with a smaller id
than any open one, the earliest canopy in range is final, so the rounds reproduce
the sequential result exactly, for any number of canopies.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from canopia.functions.vectors import CenterSet
from canopia.operators.nearest import first_below, l1_block, matrix, ship_package, with_first_within
from canopia.session import job_dir, run_id

MERGE_BATCH = 2048
POINTS_PER_SHARD = 1_000_000
MIN_SHARDS = 4

CANDIDATE_SCHEMA = T.StructType(
    [
        T.StructField("leader_id", T.LongType(), False),
        T.StructField("shard", T.LongType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), True), False),
        T.StructField("weight", T.LongType(), False),
    ]
)


def default_radius(points: DataFrame) -> DataFrame:
    """n, null_rows, min_dim, max_dim, uniform and the radius ceil(dim/10)*400.

    Over rows with non-null features (null elements count toward the length);
    rows with null features are counted in ``null_rows``. The radius is null
    when lengths differ.
    """
    size = F.when(F.col("features").isNotNull(), F.size("features"))  # size(null) is -1 outside ANSI mode
    agg = points.agg(
        F.count("features").alias("n"),
        F.count_if(F.col("features").isNull()).alias("null_rows"),
        F.min(size).alias("min_dim"),
        F.max(size).alias("max_dim"),
    )
    uniform = F.col("min_dim") == F.col("max_dim")
    return agg.select(
        F.col("n").cast("long"),
        F.col("null_rows").cast("long"),
        F.col("min_dim").cast("int"),
        F.col("max_dim").cast("int"),
        uniform.alias("uniform"),
        F.when(uniform, (F.ceil(F.col("max_dim") / F.lit(10)) * F.lit(400)).cast("double")).alias("radius"),
    )


def shard_count(n: int) -> int:
    """Shards grow with the data, not with the cluster: max(4, ceil(n/1e6))."""
    return max(MIN_SHARDS, math.ceil(n / POINTS_PER_SHARD))


def with_shard(points: DataFrame, n: int | None = None) -> DataFrame:
    """Add ``shard = point_id mod max(4, ceil(n/1e6))``."""
    if n is None:
        n = points.count()
    return points.withColumn("shard", F.pmod(F.col("point_id"), F.lit(shard_count(n))).cast("long"))


class _Leaders:
    """Growable leader store for one shard."""

    def __init__(self, dim: int):
        self.x = np.zeros((16, dim))
        self.ids = np.zeros(16, dtype=np.int64)
        self.w = np.zeros(16, dtype=np.int64)
        self.n = 0

    def add(self, pid: int, vec: np.ndarray, weight: int) -> None:
        if self.n == len(self.ids):
            self.x = np.concatenate([self.x, np.zeros_like(self.x)])
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
            self.w = np.concatenate([self.w, np.zeros_like(self.w)])
        self.x[self.n] = vec
        self.ids[self.n] = pid
        self.w[self.n] = weight
        self.n += 1


def first_fit(x: np.ndarray, ids: np.ndarray, weights: np.ndarray, leaders: _Leaders, radius: float) -> None:
    """Run first-fit for rows ``x`` (in order) against and into ``leaders``."""
    base = leaders.n
    if base:
        first = first_below(x, leaders.x[:base], radius)
    else:
        first = np.full(len(ids), -1, dtype=np.int64)
    hit = first >= 0
    if hit.any():
        np.add.at(leaders.w, first[hit], weights[hit])
    for i in np.flatnonzero(~hit):
        if leaders.n > base:
            d = l1_block(x[i : i + 1], leaders.x[base : leaders.n])[0]
            near = np.flatnonzero(d < radius)
            if len(near):
                leaders.w[base + near[0]] += weights[i]
                continue
        leaders.add(int(ids[i]), x[i], int(weights[i]))


def first_fit_kernel(radius: float, dim: int, id_col: str, weight_col: str | None):
    """The ``mapInArrow`` function that runs first-fit over batches sorted by
    (shard, id) and emits one ``CANDIDATE_SCHEMA`` row per leader."""

    def emit(shard, leaders: _Leaders):
        n = leaders.n
        centers = pa.FixedSizeListArray.from_arrays(pa.array(leaders.x[:n].ravel()), dim)
        return pa.RecordBatch.from_arrays(
            [
                pa.array(leaders.ids[:n]),
                pa.array(np.full(n, shard, dtype=np.int64)),
                centers.cast(pa.list_(pa.float64())),
                pa.array(leaders.w[:n]),
            ],
            names=["leader_id", "shard", "center", "weight"],
        )

    def run(batches):
        shard = None
        leaders = None
        for b in batches:
            if b.num_rows == 0:
                continue
            shards = b.column("shard").to_numpy(zero_copy_only=False)
            ids = b.column(id_col).to_numpy(zero_copy_only=False)
            x, ok = matrix(b.column("features"), dim)
            if not ok.all():
                raise ValueError(f"first-fit needs vectors of exactly {dim} values")
            w = (
                b.column(weight_col).to_numpy(zero_copy_only=False).astype(np.int64)
                if weight_col
                else np.ones(len(ids), dtype=np.int64)
            )
            cuts = np.flatnonzero(np.diff(shards)) + 1
            for lo, hi in zip(np.r_[0, cuts], np.r_[cuts, len(ids)]):
                s = int(shards[lo])
                if s != shard:
                    if leaders is not None and leaders.n:
                        yield emit(shard, leaders)
                    shard, leaders = s, _Leaders(dim)
                first_fit(x[lo:hi], ids[lo:hi], w[lo:hi], leaders, radius)
        if leaders is not None and leaders.n:
            yield emit(shard, leaders)

    return run


def local_canopies(points: DataFrame, radius: float, dim: int, n: int | None = None) -> DataFrame:
    """First-fit candidates per shard: ``(leader_id, shard, center, weight)``.

    ``points`` are valid ``(point_id, features)`` rows; a ``shard`` column is
    added unless present. One shuffle places each shard in one partition,
    sorted by point id; the result does not depend on how the input is stored.
    """
    ship_package(points.sparkSession)
    if "shard" not in points.columns:
        points = with_shard(points, n)
    ordered = (
        points.select("point_id", "shard", "features")
        .repartition("shard")
        .sortWithinPartitions("shard", "point_id")
    )
    return ordered.mapInArrow(first_fit_kernel(float(radius), dim, "point_id", None), CANDIDATE_SCHEMA)


CANOPY_SCHEMA = T.StructType(
    [
        T.StructField("canopy_id", T.IntegerType(), False),
        T.StructField("leader_id", T.LongType(), False),
        T.StructField("center", T.ArrayType(T.DoubleType(), True), False),
        T.StructField("weight", T.LongType(), False),
    ]
)


def merge_canopies(candidates: DataFrame, radius: float, dim: int, batch: int = MERGE_BATCH) -> DataFrame:
    """Merge candidates into ``(canopy_id, leader_id, center, weight)``.

    Each candidate joins the earliest canopy in range (at ``radius``) and its
    weight is added there; canopy ids count from 1 in creation order. Every
    round turns the lowest ``batch`` open candidates into canopies and settles
    all others that lie in range of one of these, so neither the driver nor a
    task ever holds more than one round's canopies, however many there are.
    """
    spark = candidates.sparkSession
    folder = f"{job_dir(spark, 'canopy_merge')}/{run_id()}"
    open_ = candidates.select("leader_id", "center", "weight")
    count, written = 0, []
    while True:
        head = open_.orderBy("leader_id").limit(batch).collect()
        leaders = _Leaders(dim)
        if head:
            x = np.array([r["center"] for r in head], dtype=np.float64)
            first_fit(x, *(np.array([r[c] for r in head], dtype=np.int64) for c in ("leader_id", "weight")), leaders, float(radius))
        ids = range(count + 1, count + leaders.n + 1)
        found = list(zip(ids, leaders.ids[: leaders.n].tolist(), leaders.x[: leaders.n].tolist(), leaders.w[: leaders.n].tolist()))
        canopies = spark.createDataFrame(found, CANOPY_SCHEMA)
        count += leaders.n
        last = len(head) < batch  # nothing was open but these, so their weights are whole
        if last and not written:
            return canopies
        if not last:
            block = CenterSet(tuple(ids), tuple(tuple(c[2]) for c in found))
            with_first_within(open_, block, radius, dim, "center", "canopy_id").write.parquet(f"{folder}/settled-{len(written)}")
            settled = spark.read.parquet(f"{folder}/settled-{len(written)}")
            open_ = settled.where("canopy_id is null").drop("canopy_id")
            weights = settled.where("canopy_id is not null").groupBy("canopy_id").agg(F.sum("weight").alias("weight"))
            canopies = canopies.drop("weight").join(weights, "canopy_id")
        written.append(f"{folder}/canopies-{len(written)}")
        canopies.write.parquet(written[-1])
        if last:
            return spark.read.schema(CANOPY_SCHEMA).parquet(*written)
