"""Exact nearest neighbours of every series in L1 distance, pruned by distances to pivots.

Every series belongs to the cell of its nearest pivot. A first pass compares it
with its own cell, which bounds how far its neighbours can be. By the triangle
inequality a cell whose distances to its pivot all differ too much from the
series' own distance to that pivot holds no neighbour, so the second pass visits
the remaining cells only. Cells of many series are split, so that a task holds a
bounded number at once.

Equal series are compared once, under the smallest of their names.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopia.functions.vectors import CenterSet
from canopia.operators.nearest import l1_block, matrix, ship_package, with_nearest
from canopia.session import job_dir, run_id

MAX_PIVOTS = 1024
SHARD_ROWS = 8192
CELLS = 1 << 20  # distances that a task holds at once
SLACK = 1e-9  # bounds are sums of rounded numbers


def _stored(df: DataFrame, folder: str, name: str) -> DataFrame:
    df.write.parquet(f"{folder}/{name}")
    return df.sparkSession.read.parquet(f"{folder}/{name}")


def _visit(series: DataFrame, visits: DataFrame, dim: int, wanted: int) -> DataFrame:
    """``asked, name, distance``: the nearest series that each visit finds in its part of a cell.

    ``series`` has ``cell, shard, name, features``; ``visits`` has ``cell,
    shard, asked, features, limit`` and wants nothing beyond ``limit``.
    """
    place = ["cell", "shard"]
    held = series.select(*place, F.lit(0).alias("asks"), "name", F.lit(0.0).alias("limit"), "features")
    asked = visits.select(*place, F.lit(1).alias("asks"), F.col("asked").alias("name"), "limit", "features")

    def run(batches):
        here, names, rows = None, [], []
        for batch in batches:
            keys = np.column_stack([batch.column(c).to_numpy() for c in (*place, "asks")])
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part, key = batch.slice(a, b - a), keys[a].tolist()
                if key[:2] != here:
                    here, names, rows = key[:2], [], []
                if not key[2]:
                    names.append(part.column("name"))
                    rows.append(matrix(part.column("features"), dim)[0])
                elif rows:
                    names, rows = [pa.concat_arrays(names)], [np.concatenate(rows)]
                    yield from nearest(part, names[0], rows[0])

    def nearest(part, names, rows):
        x, _ = matrix(part.column("features"), dim)
        limit = part.column("limit").to_numpy()[:, None]
        step = max(1, CELLS // len(rows))
        for a in range(0, len(x), step):
            d = l1_block(x[a : a + step], rows)
            near = d <= limit[a : a + step]
            if wanted < len(rows):
                near &= d <= np.partition(d, wanted - 1, axis=1)[:, wanted - 1 : wanted]  # ties stay
            row, column = np.nonzero(near)
            columns = [part.column("name").take(pa.array(a + row)), names.take(pa.array(column)), pa.array(d[row, column])]
            yield pa.RecordBatch.from_arrays(columns, ["asked", "name", "distance"])

    order = [*place, "asks"]
    dealt = held.union(asked).repartition(*place).sortWithinPartitions(*order)
    return dealt.mapInArrow(run, "asked string, name string, distance double")


def nearest_peers(series: DataFrame, dim: int, k: int = 5) -> DataFrame:
    """``symbol, rank, peer, distance``: the ``k`` nearest others of every ``(symbol, features)``.

    Ties go to the smaller symbol. Symbols are unique; every other symbol is a candidate.
    """
    spark = series.sparkSession
    ship_package(spark)
    folder, wanted = f"{job_dir(spark, 'peers')}/{run_id()}", k + 1  # a series finds itself
    series = _stored(series.select("symbol", "features"), folder, "series")
    first = Window.partitionBy("features").orderBy("symbol")
    distinct = series.withColumn("n", F.row_number().over(first)).where(F.col("n") <= wanted)
    distinct = distinct.groupBy("features").agg(F.array_sort(F.collect_list("symbol")).alias("symbols"))
    distinct = _stored(distinct.select(F.get("symbols", F.lit(0)).alias("name"), "symbols", "features"), folder, "distinct")
    count = distinct.count()
    if not count:
        return spark.createDataFrame([], "symbol string, rank int, peer string, distance double")
    chosen = distinct.orderBy(F.xxhash64("name"), "name").limit(min(MAX_PIVOTS, math.isqrt(count) + 1)).collect()
    pivots = CenterSet(tuple(range(len(chosen))), tuple(tuple(r.features) for r in chosen))
    near = with_nearest(distinct.select("name", "features"), pivots, None, dim, canopy_col="cell")
    near = _stored(near.withColumnRenamed("canopy_distance", "off"), folder, "cells")
    cells = near.groupBy("cell").agg(F.count("*").alias("n"), F.min("off").alias("least"), F.max("off").alias("most")).collect()
    shards, least, most = np.zeros(len(chosen), dtype=np.int64), np.full(len(chosen), np.inf), np.full(len(chosen), -np.inf)
    for r in cells:  # one row per pivot
        shards[r.cell], least[r.cell], most[r.cell] = r.n // SHARD_ROWS + 1, r.least, r.most
    split = F.get(F.array(*(F.lit(int(n)) for n in shards)), F.col("cell"))
    near = near.withColumn("shard", F.pmod(F.xxhash64("name"), split).cast("int"))
    every_shard = F.explode(F.sequence(F.lit(0), (split - 1).cast("int"))).alias("shard")

    own = near.select("cell", F.col("name").alias("asked"), "features", F.lit(float("inf")).alias("limit"), every_shard)
    found = _stored(_visit(near, own, dim, wanted), folder, "own-cell")
    rank = F.row_number().over(Window.partitionBy("asked").orderBy("distance", "name"))
    limits = found.withColumn("n", rank).where(F.col("n") == wanted).select("asked", F.col("distance").alias("limit"))

    points = np.array(pivots.vectors)

    def open_cells(batches):
        """The other cells that may hold a series within the limit."""
        for batch in batches:
            x, _ = matrix(batch.column("features"), dim)
            to, own, limit = l1_block(x, points), batch.column("cell").to_numpy(), batch.column("limit").to_numpy()[:, None]
            bound = np.maximum(to - most, least - to)
            bound = np.maximum(bound, (to - to[np.arange(len(x)), own][:, None]) / 2)  # cells are those of the nearest pivot
            may = (bound <= limit + SLACK * (1 + to)) & (shards > 0)
            may[np.arange(len(x)), own] = False
            row, cell = np.nonzero(may)
            columns = [batch.column(c).take(pa.array(row)) for c in ("name", "features", "limit")]
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), *columns], ["cell", "asked", "features", "limit"])

    bounded = near.join(limits.withColumnRenamed("asked", "name"), "name", "left").fillna(float("inf"), ["limit"])
    bounded = bounded.select("cell", "name", "features", "limit")
    visits = bounded.mapInArrow(open_cells, "cell int, asked string, features array<double>, limit double")
    found = found.union(_visit(near, visits.select("*", every_shard), dim, wanted))

    found = found.join(distinct.select("name", "symbols"), "name").select("asked", "distance", F.explode("symbols").alias("peer"))
    found = found.withColumn("n", F.row_number().over(Window.partitionBy("asked").orderBy("distance", "peer")))
    found = found.where(F.col("n") <= wanted).groupBy("asked").agg(F.collect_list(F.struct("n", "peer", "distance")).alias("found"))
    answers = distinct.join(found, distinct["name"] == found["asked"]).select("features", "found")
    others = F.filter(F.array_sort("found"), lambda x: x["peer"] != F.col("symbol"))
    answers = series.join(answers, "features").select("symbol", F.posexplode(F.slice(others, 1, k)).alias("at", "best"))
    return answers.select("symbol", (F.col("at") + 1).alias("rank"), "best.peer", "best.distance")
