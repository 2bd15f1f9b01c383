"""Near-duplicate documents by circulant MinHash and exact Jaccard verification.

All coordinates of a signature come from two permutations: the first spreads
the shingles over a circle, the second, shifted by one place per coordinate,
ranks them. Documents that agree in a whole band of coordinates are candidates.

Equal shingle sets form one class, and only one document of a class is
compared. In a bucket of a band, every member is first compared with its
most central one, which unites large groups of copies with about one comparison
per document. What then still stands apart within a bucket is compared in full. So
no bucket is capped, and no pair inside a united group is ever formed.

Links count only once confirmed on the whole shingle sets. A document without
words, or without an id, is linked with nothing. Rows that share an id count as
one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopia.llm.storage import map_batches, stored
from canopia.llm.words import VISIBLE, shingles, slices, split, word_hashes
from canopia.operators.nearest import ship_package
from canopia.session import work_dir

CIRCLE_BITS = 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=2)
def _shifted_ranks(coordinates: int) -> np.ndarray:
    """Row ``p`` holds the ranks of place ``p`` under the shifts 0, 1, ... of the second permutation."""
    ranks = np.random.default_rng(11).permutation(1 << CIRCLE_BITS).astype(np.int32)
    ranks = np.concatenate([ranks, ranks[: coordinates - 1]])
    return np.lib.stride_tricks.sliding_window_view(ranks, coordinates)


def minhash(shingle_set: np.ndarray, coordinates: int) -> np.ndarray:
    """Circulant MinHash signature of a non-empty set of mixed 64-bit hashes."""
    ranks = _shifted_ranks(coordinates)
    places = (shingle_set >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
    out = ranks[places[:2048]].min(axis=0)
    for k in range(2048, len(places), 2048):
        np.minimum(out, ranks[places[k : k + 2048]].min(axis=0), out=out)
    return out


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    parts = signature.reshape(bands, -1).astype(np.uint64)
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for column in parts.T:
        total = (total ^ (total >> np.uint64(29))) * _MIX + column
    return (total * _MIX).astype(np.int64)


def signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """One row per document: its set size, a digest and the hashes of the set, and its band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            words = split(batch.column("text"), VISIBLE)
            hashes = word_hashes(words)
            out: list[tuple] = []
            for a, b in zip(words.bounds, words.bounds[1:]):
                found = shingles(hashes[a:b], size)
                if len(found):
                    keys = band_hashes(minhash(found, bands * rows), bands)
                    members = (found >> np.uint64(32)).astype(np.uint32)
                    out.append((len(found), hashlib.blake2b(found, digest_size=16).digest(), members.tobytes(), keys))
                else:
                    out.append((0, None, None, None))
            n, digest, members, keys = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n, pa.int64()),
                    pa.array(digest, pa.binary()),
                    pa.array(members, pa.binary()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_id", "members", "keys"],
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"),
        run,
        "doc_id long, n_shingles long, set_id binary, members binary, keys array<long>",
    )


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` whose intersection is at least ``percent`` % of their union."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 512) for k in range(0, batch.num_rows, 512)):
                keep = []
                for x, y in zip(part.column("set_a"), part.column("set_b")):
                    x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in (x, y))
                    if len(x) > len(y):
                        x, y = y, x
                    shared = 0
                    if 100 * len(x) >= percent * len(y):
                        at = np.searchsorted(y, x)
                        shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
                    keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(keep))

    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("members").alias("set_a")), "a")
    joined = joined.join(sets.select(F.col("doc_id").alias("b"), F.col("members").alias("set_b")), "b")
    return map_batches(joined.select("a", "b", "set_a", "set_b"), run, "a long, b long")


def linked_in_groups(labelled: DataFrame, sets: DataFrame, percent: int, block: int = 1024) -> DataFrame:
    """Links between documents that share a pivot but not its component, and all others of that pivot.

    Both sides are dealt into blocks of about ``block`` documents, and every
    task compares two blocks. Only links leave the task, never the pairs compared.
    """
    members = labelled.select("pivot", "doc_id", "component").distinct()
    tops = members.where("doc_id = pivot").select("pivot", F.col("component").alias("top"))
    members = members.join(tops, "pivot").withColumn("apart", F.col("component") != F.col("top")).where("doc_id <> pivot")
    blocks = members.groupBy("pivot").agg(
        F.ceil(F.count_if("apart") / block).alias("rows"), F.ceil(F.count("*") / block).alias("columns")
    )
    members = members.join(blocks.where("rows > 0"), "pivot").join(sets.select("doc_id", "members"), "doc_id")
    place = F.xxhash64("doc_id")
    rows = members.where("apart").select("*", F.pmod(place, "rows").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"))
    columns = members.select("*", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.pmod(place, "columns").alias("column"))
    names = ["pivot", "row", "column", "doc_id", "component", "members"]
    dealt = rows.select(*names, F.lit(True).alias("left")).union(columns.select(*names, F.lit(False).alias("left")))

    def run(group: pa.Table) -> pa.Table:
        left, right = (group.filter(pc.equal(group.column("left"), side)) for side in (True, False))
        found: list[tuple[int, int]] = []
        if len(left) and len(right):
            own = [np.frombuffer(v.as_buffer(), dtype=np.uint32) for v in left.column("members")]
            sizes = np.array([len(v) for v in own])
            values = np.concatenate(own)
            order = np.argsort(values, kind="stable")
            values, holder = values[order], np.repeat(np.arange(len(own)), sizes)[order]
            ids, parts = left.column("doc_id").to_numpy(), left.column("component").to_numpy()
            others = zip(right.column("doc_id").to_pylist(), right.column("component").to_pylist(), right.column("members"))
            for doc, part, raw in others:
                theirs = np.frombuffer(raw.as_buffer(), dtype=np.uint32)
                low, high = np.searchsorted(values, theirs), np.searchsorted(values, theirs, "right")
                count = high - low
                hits = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
                shared = np.bincount(holder[hits], minlength=len(own))
                ok = (100 * shared >= percent * (sizes + len(theirs) - shared)) & (parts != part)
                found += [(i, doc) for i in ids[ok].tolist()]
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    ship_package(labelled.sparkSession)
    return dealt.groupBy("pivot", "row", "column").applyInArrow(run, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """``(doc_id, component)`` for every linked document: the smallest id it is connected with.

    Alternates two steps until nothing changes: hang the larger neighbours of a
    node on its smallest one, then the smaller neighbours. Both are a minimum
    per node and a join, so no neighbour list is ever gathered.
    """
    work_dir(links.sparkSession)  # registers the checkpoint folder
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        hung = edges.join(least, "u")
        edges = hung.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = edges.union(least.select("u", "m")).distinct().checkpoint()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, bands: int = 32, rows: int = 5) -> DataFrame:
    """Groups of near-duplicates: ``doc_id, n_shingles, component_id, kept``, one row per row of ``docs``.

    ``size`` words make a shingle. ``component_id`` is the smallest id of the
    group, and that document is ``kept``; so is a document without an id. At a
    similarity of 80 %, 32 bands of 5 rows miss a pair in 3 of a million cases.
    """
    table = stored(signatures(docs, size, bands, rows), "signatures")
    classes = table.where("set_id is not null and doc_id is not null").groupBy("set_id")
    classes = classes.agg(F.min("doc_id").alias("leader"))
    sets = table.join(classes.select(F.col("leader").alias("doc_id")).distinct(), "doc_id", "left_semi")
    sets = sets.where("set_id is not null")
    entries = _with_pivots(sets.select("doc_id", F.explode("keys").alias("key")))

    # first, one comparison per document, with the most central pivot of all its buckets
    central = F.max(F.struct("weight", (-F.col("pivot")).alias("id")))
    nearest = entries.where("doc_id <> pivot").groupBy("doc_id").agg((-central["id"]).alias("a"))
    tested = nearest.select("a", F.col("doc_id").alias("b"))
    links = stored(confirmed(tested, sets, percent), "links")
    # then with the pivots of its other buckets, unless both hang on the same document
    hung = links.select(F.col("b").alias("doc_id"), F.col("a").alias("component"))
    apart = _apart(_labelled(entries, hung)).select(F.col("pivot").alias("a"), F.col("doc_id").alias("b"))
    more = apart.distinct().join(tested, ["a", "b"], "left_anti")
    links = components(links.union(confirmed(more, sets, percent)))
    # last, whatever is apart from its bucket's pivot, with all others that share the pivot
    rest = stored(linked_in_groups(_labelled(entries, links), sets, percent), "links")
    found = components(links.select(F.col("doc_id").alias("a"), F.col("component").alias("b")).union(rest))

    found = classes.join(found.withColumnRenamed("doc_id", "leader"), "leader", "left")
    found = found.select("set_id", F.coalesce("component", "leader").alias("component_id"))
    out = table.select("doc_id", "n_shingles", "set_id").join(found, "set_id", "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(F.col("doc_id") == own, F.lit(True)).alias("kept")
    )


def _with_pivots(entries: DataFrame) -> DataFrame:
    """Entries of buckets with several members, with each bucket's most central one and its weight.

    The weight of a document is the size of all its buckets together. A text
    from which many near copies derive has more in common with them than they
    have with each other, so it weighs most.
    """
    sizes = entries.groupBy("key").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    entries = stored(entries.join(sizes.where("low <> high").select("key", "n"), "key"), "candidates")
    weights = entries.groupBy("doc_id").agg(F.sum("n").alias("weight"))
    heaviest = F.max(F.struct("weight", (-F.col("doc_id")).alias("id"))).alias("top")
    pivots = entries.join(weights, "doc_id").groupBy("key").agg(heaviest)
    pivots = pivots.select("key", (-F.col("top.id")).alias("pivot"), F.col("top.weight").alias("weight"))
    return stored(entries.select("key", "doc_id").join(pivots, "key"), "candidates")


def _labelled(entries: DataFrame, found: DataFrame) -> DataFrame:
    """Bucket entries with the component of each document, itself if it has no link yet."""
    return entries.join(found, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def _apart(labelled: DataFrame) -> DataFrame:
    """Entries whose component is not that of their bucket's pivot."""
    tops = labelled.where("doc_id = pivot").select("key", F.col("component").alias("top"))
    return labelled.join(tops, "key").where("component <> top")
