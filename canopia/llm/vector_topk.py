"""Exact nearest vectors by inner product, found in three phases under one threshold.

Vectors are cut into parts, and each part of each shard holds a list of local
scores for every query. The first phase gathers the best entries of every list;
the totals of these give a safe cutoff, as the results cannot be worse. A vector
that reaches the cutoff reaches its equal share in at least one part. So the second
phase collects only entries from that share on, and drops those whose remaining
parts cannot make up for the rest. The third phase computes the whole scores of
what remains.

Components are scaled and rounded down to integers, so all scores are exact.
Components too large for a score of 64 bits are held at the largest that fits.
Vectors that are null, empty, or hold a null or non-finite component take no part,
nor do rows without an id; vectors of different length are never compared. Equal
vectors are one entry that keeps the smallest ids, and equal queries are asked
once, so masses of copies cost no more than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopia.llm.storage import map_batches, stored

#: Scores that a task holds at once.
CELLS = 1 << 21
#: No score lies below this.
LEAST = -(2**62)
Picker = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, codes`` of the usable vectors, with ``floor(scale * x)`` for each component."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size("embedding") > 0)
    most = F.floor(F.sqrt(F.lit(float(-LEAST)) / F.size("embedding")))
    codes = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), most), -most))
    return vectors.where("vec_id is not null").where(usable).select(F.col("vec_id").cast("long"), codes.alias("codes"))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, exactly."""
    if float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1] < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _local_scores(entries: DataFrame, asked: DataFrame, shards: int, parts: int, pick: Picker) -> DataFrame:
    """``ask, id, part, score`` of the local scores that ``pick`` takes by scores and shares.

    ``asked`` has the columns ``ask, codes, share``.
    """
    size = F.ceil(F.size("codes") / F.lit(parts)).cast("int")
    own = F.slice("codes", F.col("part") * size + 1, size).alias("codes")
    every_part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    every_shard = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard")
    place = [F.size("codes").alias("size"), "part", "shard"]
    held = entries.select(F.col("id"), "codes", every_part, F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
    held = held.select(*place, F.lit(0).alias("asks"), "id", F.lit(0).cast("long").alias("share"), own)
    asked = asked.select("ask", "codes", "share", every_part).select("*", every_shard)
    asked = asked.select(*place, F.lit(1).alias("asks"), F.col("ask").alias("id"), "share", own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The vectors of a list come before its queries, so only one list is held at a time."""
        here, held = None, []
        for batch in batches:
            places = np.column_stack([batch.column(c).to_numpy() for c in ("size", "part", "shard", "asks")])
            cuts = [0, *(np.flatnonzero((places[1:] != places[:-1]).any(axis=1)) + 1).tolist(), len(places)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if here != places[a, :3].tolist():
                    here, held = places[a, :3].tolist(), []
                ids, share = (batch.column(c).to_numpy()[a:b] for c in ("id", "share"))
                codes = batch.column("codes").slice(a, b - a).flatten().to_numpy()
                codes = codes.reshape(b - a, len(codes) // (b - a))
                if not places[a, 3]:
                    held.append((ids, codes))
                elif held:
                    held = [tuple(np.concatenate(x) for x in zip(*held))]
                    yield from answers(held[0], ids, codes, share, here[1])

    def answers(held, asks, codes, share, part) -> Iterator[pa.RecordBatch]:
        ids, matrix = held
        step = max(1, CELLS // len(ids))
        for a in range(0, len(asks), step):
            scores = products(codes[a : a + step], matrix)
            row, column = pick(scores, share[a : a + step, None])
            columns = [asks[a + row], ids[column], np.full(len(row), part, np.int32), scores[row, column]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["ask", "id", "part", "score"])

    order = ["size", "part", "shard"]
    dealt = held.union(asked).repartition(shards * parts, *order).sortWithinPartitions(*order, "asks")
    return map_batches(dealt, run, "ask long, id long, part int, score long")


def _whole_scores(pairs: DataFrame, entries: DataFrame, asked: DataFrame) -> DataFrame:
    """``ask, ids, score``: inner products of the whole vectors."""
    pairs = pairs.join(entries, "id").join(asked.select("ask", F.col("codes").alias("sought")), "ask")
    score = F.aggregate(F.zip_with("codes", "sought", lambda x, y: x * y), F.lit(0).cast("long"), lambda s, x: s + x)
    return pairs.select("ask", "ids", score.alias("score"))


def search(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, parts: int = 2, shard_rows: int = 8192, gathered: int = 64
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of highest score for every query but itself.

    ``queries`` has the columns of ``vectors``. Shards hold about
    ``shard_rows`` distinct vectors, whatever the size of the table. The first
    phase takes at least ``gathered`` entries per list: more of them raise the
    cutoff, and change no result.
    """
    wanted = k + 1  # a query may find itself
    gathered = max(gathered, wanted)
    order = Window.partitionBy("codes").orderBy("vec_id")
    entries = whole_numbers(vectors, scale).withColumn("n", F.row_number().over(order)).where(F.col("n") <= wanted)
    entries = entries.groupBy("codes").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    entries = stored(entries.select(F.get("ids", F.lit(0)).alias("id"), "ids", "codes"), "vectors")
    queries = whole_numbers(queries, scale)
    asked = stored(queries.groupBy("codes").agg(F.min("vec_id").alias("ask")), "queries")
    shards = entries.count() // shard_rows + 1

    def best(scores: np.ndarray, _) -> tuple[np.ndarray, np.ndarray]:
        n = min(gathered, scores.shape[1])
        column = np.argpartition(scores, scores.shape[1] - n, axis=1)[:, -n:]
        return np.repeat(np.arange(len(scores)), n), column.ravel()

    first = _local_scores(entries, asked.withColumn("share", F.lit(0).cast("long")), shards, parts, best)
    leading = Window.partitionBy("ask", "part").orderBy(F.desc("score"), "id")
    first = first.withColumn("n", F.row_number().over(leading)).where(F.col("n") <= gathered).select("ask", "id").distinct()
    totals = _whole_scores(first, entries, asked).groupBy("ask").agg(F.sort_array(F.collect_list("score"), False).alias("totals"))
    # With fewer entries than wanted, these are all there are, and nothing may be cut off.
    cutoffs = totals.select("ask", F.coalesce(F.get("totals", F.lit(wanted - 1)), F.lit(LEAST)).alias("cutoff"))
    rounded_up = F.expr(f"if(cutoff = {LEAST}, cutoff, (cutoff + if(cutoff > 0, {parts - 1}, 0)) div {parts})")
    cutoffs = stored(cutoffs.withColumn("share", rounded_up), "cutoffs")

    second = _local_scores(entries, asked.join(cutoffs, "ask"), shards, parts, lambda scores, share: np.nonzero(scores >= share))
    known = second.groupBy("ask", "id").agg(F.sum("score").alias("known"), F.count("*").alias("n")).join(cutoffs, "ask")
    possible = F.col("known") + (parts - F.col("n")) * (F.col("share") - 1) >= F.col("cutoff")
    found = _whole_scores(known.where(possible).select("ask", "id"), entries, asked)

    top = Window.partitionBy("ask").orderBy(F.desc("score"), "vec_id")
    found = found.select("ask", "score", F.explode("ids").alias("vec_id")).withColumn("n", F.row_number().over(top))
    found = found.where(F.col("n") <= wanted).groupBy("ask").agg(F.collect_list(F.struct("n", "vec_id", "score")).alias("found"))
    answers = queries.join(asked, "codes").select(F.col("vec_id").alias("query_id"), "ask").join(found, "ask")
    others = F.filter(F.array_sort("found"), lambda x: x["vec_id"] != F.col("query_id"))
    answers = answers.select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "best"))
    return answers.select("query_id", (F.col("at") + 1).alias("rank"), "best.vec_id", "best.score")
