"""Approximate nearest neighbours: one navigable small-world graph per shard.

Equal vectors are one node, which keeps the smallest ids; so no mass of copies
fills the neighbourhood of a node. A graph has layers of decreasing size, and
each layer stores its neighbours in one flat array. Queries descend through the
layers of every shard's graph, and a window merges what the shards return.

The graph only proposes candidates; cosines are computed from the original
vectors in double precision. Vectors that are null, empty or all zero, or hold a
null, NaN or infinity, take no part. Vectors of different length are never
compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from canopia.llm.storage import map_batches


class LayeredGraph:
    """Small-world graph over the rows of a matrix, for cosine similarity."""

    def __init__(self, vectors: np.ndarray, links: int = 14, breadth: int = 64, seed: int = 5):
        norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))[:, None]
        self.unit = (vectors / norms).astype(np.float32)
        n = len(vectors)
        tops = (-np.log(1 - np.random.default_rng(seed).random(n)) / math.log(links)).astype(int)
        self.links, self.breadth = links, breadth
        self.neighbours: list[np.ndarray] = []  # per layer, node k owns the slots from k * width on
        self.used: list[np.ndarray] = []
        self.seen, self.turn = np.zeros(n, dtype=np.int64), 0
        self.entry = 0
        for node in range(n):
            self._insert(node, int(tops[node]))

    def _width(self, layer: int) -> int:
        return self.links * (1 if layer else 2)

    def _insert(self, node: int, top: int) -> None:
        query, entry, height = self.unit[node], [self.entry], len(self.neighbours)
        for layer in range(height - 1, top, -1):
            entry = [self._search(query, entry, 1, layer)[0][1]]
        for layer in range(min(top, height - 1), -1, -1):
            near = self._search(query, entry, self.breadth, layer)
            entry = [k for _, k in near]
            chosen = self._spread(np.array(entry), np.array([s for s, _ in near]))[: self.links]
            self._link(layer, node, chosen)
            for k in chosen.tolist():
                self._link_back(layer, k, node)
        for layer in range(height, top + 1):
            self.neighbours.append(np.zeros(len(self.unit) * self._width(layer), dtype=np.int32))
            self.used.append(np.zeros(len(self.unit), dtype=np.int32))
            self.entry = node

    def _spread(self, nodes: np.ndarray, likeness: np.ndarray) -> np.ndarray:
        """Of candidates, best first, those nearer to the new node than to one already chosen."""
        among = self.unit[nodes] @ self.unit[nodes].T
        closest = np.full(len(nodes), -np.inf, dtype=np.float32)
        chosen = []
        for k in range(len(nodes)):
            if likeness[k] > closest[k]:
                chosen.append(k)
                np.maximum(closest, among[k], out=closest)
                if len(chosen) == self.links:
                    break
        return nodes[chosen]

    def _link(self, layer: int, node: int, to: np.ndarray) -> None:
        at = node * self._width(layer)
        self.neighbours[layer][at : at + len(to)] = to
        self.used[layer][node] = len(to)

    def _link_back(self, layer: int, node: int, to: int) -> None:
        width, used = self._width(layer), int(self.used[layer][node])
        at = node * width
        if used < width:
            self.neighbours[layer][at + used] = to
            self.used[layer][node] = used + 1
            return
        nodes = np.append(self.neighbours[layer][at : at + width], to)
        likeness = self.unit[nodes] @ self.unit[node]
        order = np.argsort(-likeness, kind="stable")
        self._link(layer, node, self._spread(nodes[order], likeness[order]))

    def _search(self, query: np.ndarray, entry: list[int], breadth: int, layer: int) -> list[tuple[float, int]]:
        """The ``breadth`` most similar nodes met on the way from ``entry``, best first."""
        self.turn += 1
        turn, seen, width = self.turn, self.seen, self._width(layer)
        neighbours, used = self.neighbours[layer], self.used[layer]
        seen[entry] = turn
        open_: list[tuple[float, int]] = []
        best: list[tuple[float, int]] = []
        for k, like in zip(entry, (self.unit[entry] @ query).tolist()):
            heappush(open_, (-like, k))
            heappush(best, (like, k))
        while len(best) > breadth:
            heappop(best)
        while open_:
            like, node = heappop(open_)
            if len(best) == breadth and -like < best[0][0]:
                break
            near = neighbours[node * width : node * width + used[node]]
            near = near[seen[near] != turn]
            seen[near] = turn
            for like, k in zip((self.unit[near] @ query).tolist(), near.tolist()):
                if len(best) < breadth:
                    heappush(best, (like, k))
                elif like > best[0][0]:
                    heapreplace(best, (like, k))
                else:
                    continue
                heappush(open_, (-like, k))
        return sorted(best, reverse=True)

    def search(self, query: np.ndarray, breadth: int) -> np.ndarray:
        """Rows of the most similar vectors that the graph finds."""
        query = query.astype(np.float64)  # squares of very large or small components leave single precision
        query, entry = (query / np.linalg.norm(query)).astype(np.float32), [self.entry]
        for layer in range(len(self.neighbours) - 1, 0, -1):
            entry = [self._search(query, entry, 1, layer)[0][1]]
        return np.array([k for _, k in self._search(query, entry, breadth, 0)])


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the vectors that have a direction, with float components."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    return rows.where("vec_id is not null").where(finite & F.exists("embedding", lambda x: x != 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 8192, breadth: int = 128) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors of largest cosine for every query but itself.

    ``queries`` has the columns of ``vectors``. Shards hold about
    ``shard_rows`` distinct vectors, whatever the size of the table.
    """
    queries, vectors = usable(queries), usable(vectors)
    order = Window.partitionBy("embedding").orderBy("vec_id")
    nodes = vectors.withColumn("n", F.row_number().over(order)).where(F.col("n") <= k + 1)
    nodes = nodes.groupBy("embedding").agg(F.collect_list("vec_id").alias("ids"))
    shards = nodes.count() // shard_rows + 1
    key = F.struct(F.size("embedding").alias("dim"), F.pmod(F.xxhash64("embedding"), F.lit(shards)).alias("part"))
    nodes = nodes.select(key.alias("shard"), F.lit(0).alias("asks"), F.lit(None).cast("long").alias("query_id"), "ids", "embedding")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("part")
    asked = queries.select(F.col("vec_id").alias("query_id"), "embedding", every)
    asked = asked.select(
        F.struct(F.size("embedding").alias("dim"), "part").alias("shard"),
        F.lit(1).alias("asks"),
        "query_id",
        F.lit(None).cast("array<long>").alias("ids"),
        "embedding",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A shard's nodes come first, then its queries, so only one graph is held at a time."""
        shard, parts, graph = None, [], None
        for batch in batches:
            places = [(*s.values(), a) for s, a in zip(batch.column("shard").to_pylist(), batch.column("asks").to_pylist())]
            cuts = [0, *(i for i in range(1, len(places)) if places[i] != places[i - 1]), len(places)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                part, (*here, asks) = batch.slice(a, b - a), places[a]
                if here != shard:
                    shard, parts, graph = here, [], None
                if not asks:
                    parts.append((_matrix(part.column("embedding")), part.column("ids").to_pylist()))
                elif parts:
                    if graph is None:
                        original = np.concatenate([m for m, _ in parts])
                        ids = [x for _, own in parts for x in own]
                        graph = LayeredGraph(original)
                        original = original.astype(np.float64)
                        norms = np.sqrt((original**2).sum(axis=1))
                    yield answers(part, graph, original, norms, ids)

    def answers(part, graph, original, norms, ids) -> pa.RecordBatch:
        out = []
        for query, vector in zip(part.column("query_id").to_pylist(), _matrix(part.column("embedding"))):
            rows = graph.search(vector, breadth)
            vector = vector.astype(np.float64)
            scores = (original[rows] * vector).sum(axis=1) / (norms[rows] * np.sqrt((vector**2).sum()))
            found = [(-s, i) for row, s in zip(rows.tolist(), scores.tolist()) for i in ids[row] if i != query]
            out += [(query, i, -s) for s, i in sorted(found)[:k]]
        columns = zip(*out) if out else ([], [], [])
        types = (pa.int64(), pa.int64(), pa.float64())
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], ["query_id", "vec_id", "score"])

    dealt = nodes.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
    found = map_batches(dealt, run, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return found.select("query_id", "rank", "vec_id", "score")
