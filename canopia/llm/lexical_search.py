"""Ranks documents for texts by their shared words, with geometric blocks in the posting lists.

Every task indexes its share of the documents for the words of the queries. The
documents of a word's list are grouped by likeness, and each such block keeps the
largest impact of every word in it. No document of a block scores more than this
summary does, so a block is skipped only if its summary stays below the scores
that a query already has. The rest is scored in full, so the result is exact.

A query's words come in falling order of weight. What a list adds are documents
without the earlier words; so only the remaining words count for its bounds, and
the long lists of common words are seldom opened.

All counts cover all documents. Words are runs of letters, digits and characters
beyond ASCII; only A-Z are lower-cased. Null texts have no words. Documents
without an id take no part; repeated rows are documents of their own, and equal
scores are ordered by id. Only the columns named here are read.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from canopia.llm.storage import map_batches
from canopia.llm.words import ALNUM, slices, split, word_hashes

#: Bytes of query text that one pass over the documents answers, and postings that a task indexes at once.
BLOCK_BYTES, SHARD_POSTINGS = 4 << 20, 1 << 21
#: Cells of a list's summaries, and numbers that describe a document's words for grouping.
SUMMARY_CELLS, SKETCH = 1 << 23, 16


class Queries:
    """Words of a block of queries: ``count`` times ``term`` in query ``item``, sorted by item."""

    def __init__(self, ids: pa.Array, texts: pa.Array):
        words = split(texts, ALNUM)
        self.ids = ids
        self.vocabulary, term = np.unique(word_hashes(words), return_inverse=True)
        item = np.repeat(np.arange(len(ids)), np.diff(words.bounds))
        size = max(1, len(self.vocabulary))
        pairs, self.count = np.unique(item * size + term, return_counts=True)
        self.item, self.term = np.divmod(pairs, size)


@dataclass
class Postings:
    """``times`` of each query word in each document, sorted by document, and all words per document."""

    doc: np.ndarray
    term: np.ndarray
    times: np.ndarray
    words: np.ndarray


def postings(texts: pa.Array, vocabulary: np.ndarray) -> Postings:
    words = split(texts, ALNUM)
    size = np.diff(words.bounds)
    hashes = word_hashes(words)
    at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = np.flatnonzero(vocabulary[at] == hashes)
    pairs = np.repeat(np.arange(len(size)), size)[known] * len(vocabulary) + at[known]
    pairs, times = np.unique(pairs, return_counts=True)
    return Postings(*np.divmod(pairs, len(vocabulary)), times, size)


def statistics(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with words, words of all documents, and documents that hold each query word."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding = np.zeros(len(shared.value) + 2, dtype=np.int64)
        for batch in slices(batches, "text"):
            found = postings(batch.column("text"), shared.value)
            holding[:-2] += np.bincount(found.term, minlength=len(shared.value))
            holding[-2:] += np.count_nonzero(found.words), found.words.sum()
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(holding[used])], ["slot", "n"])

    found = map_batches(docs.select("text"), run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    holding = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    holding[found["slot"].to_numpy()] = found["n"].to_numpy()
    return int(holding[-2]), int(holding[-1]), holding[:-2]


def weights(n: int, holding: np.ndarray) -> np.ndarray:
    """Weight of each word by the number of documents that hold it."""
    return np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * h + 1))) for h in holding.tolist()], dtype=np.int64)


def impacts(found: Postings, n: int, total: int) -> np.ndarray:
    """What a word of weight 1 adds to a document's score: more for frequent words, less in long documents."""
    length = 25 + (75 * found.words * n) // max(1, total)
    return (1_000_000_000 * found.times) // (1000 * found.times + 8 * length[found.doc])


class Ranking:
    """The best documents of every query so far, as one task sees them."""

    def __init__(self, queries: Queries, weight: np.ndarray, k: int):
        self.queries, self.weight, self.k = queries, weight, k
        place = np.empty(len(weight), dtype=np.int64)
        place[np.lexsort((np.arange(len(weight)), -weight))] = np.arange(len(weight))
        order = np.lexsort((place[queries.term], queries.item))
        self.item, self.term = queries.item[order], queries.term[order]
        self.worth = queries.count[order] * weight[self.term]
        self.ends = np.searchsorted(self.item, np.arange(len(queries.ids)), "right")
        self.by_term = np.argsort(place[self.term], kind="stable")
        none = np.zeros(0, dtype=np.int64)
        self.best = [(none, none, none)] * len(queries.ids)  # scores, ids, rows
        self.least = np.ones(len(queries.ids), dtype=np.int64)  # scores below this cannot enter

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
        old = self.best[item]
        new = (scores >= self.least[item]) & ~np.isin(rows, old[2])
        scores, ids, rows = (np.concatenate([a, b[new]]) for a, b in zip(old, (scores, ids, rows)))
        order = np.lexsort((rows, ids, -scores))[: self.k]
        self.best[item] = scores[order], ids[order], rows[order]
        if len(order) == self.k:
            self.least[item] = scores[order[-1]]

    def search(self, shard: Shard) -> None:
        """Open the lists in falling order of weight, for the queries they can still matter to."""
        most = self.worth * shard.largest[self.term]
        total = np.concatenate([[0], np.cumsum(most)])
        rest = total[self.ends[self.item]] - total[:-1]  # the most that this and all later words of the query add
        spread = np.zeros(len(self.weight), dtype=np.int64)
        for pair in np.split(self.by_term, np.flatnonzero(np.diff(self.term[self.by_term])) + 1):
            pair = pair[rest[pair] >= self.least[self.item[pair]]]
            if not len(pair) or not shard.largest[self.term[pair[0]]]:
                continue
            rows, ends, summary = shard.blocks(self.term[pair[0]])
            for p in pair.tolist():
                item = self.item[p]
                bound = summary[:, self.term[p : self.ends[item]]] @ self.worth[p : self.ends[item]]
                open_ = np.repeat(bound >= self.least[item], np.diff(ends, prepend=0))
                if open_.any():
                    own = slice(self.ends[item - 1] if item else 0, self.ends[item])
                    spread[self.term[own]] = self.worth[own]
                    found = rows[open_]
                    self.add(item, shard.scores(found, spread), shard.ids[found], shard.first + found)
                    spread[self.term[own]] = 0


class Shard:
    """Posting lists of some documents; ``impact`` is sorted by document."""

    def __init__(self, first: int, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, impact: np.ndarray, weight: np.ndarray):
        self.first, self.ids, self.term, self.impact = first, ids, term, impact
        self.bounds = np.searchsorted(doc, np.arange(len(ids) + 1))
        order = np.argsort(term, kind="stable")
        self.listed = doc[order]
        self.lists = np.searchsorted(term[order], np.arange(len(weight) + 1))
        self.largest = np.zeros(len(weight), dtype=np.int64)
        np.maximum.at(self.largest, term, impact)
        axes = np.random.default_rng(3).standard_normal((len(weight), SKETCH), dtype=np.float32) * weight[:, None].astype(np.float32)
        self.sketch = np.zeros((len(ids), SKETCH), dtype=np.float32)
        for axis in range(SKETCH):
            self.sketch[:, axis] = np.bincount(doc, axes[term, axis] * impact, len(ids))
        self.sketch /= np.maximum(np.linalg.norm(self.sketch, axis=1, keepdims=True), 1e-30)

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all postings of the given documents, and where each document's begin."""
        size = self.bounds[rows + 1] - self.bounds[rows]
        begin = np.cumsum(size) - size
        return np.repeat(self.bounds[rows] - begin, size) + np.arange(size.sum()), begin

    def scores(self, rows: np.ndarray, worth: np.ndarray) -> np.ndarray:
        entries, begin = self._entries(rows)
        return np.add.reduceat(self.impact[entries] * worth[self.term[entries]], begin)

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Documents with the word, block by block; the end of each block; its largest impact of every word."""
        rows = self.listed[self.lists[term] : self.lists[term + 1]]
        n = max(1, min(math.isqrt(len(rows)), SUMMARY_CELLS // len(self.largest)))
        centres = self.sketch[rows[np.arange(n) * len(rows) // n]]
        block = np.concatenate([(self.sketch[part] @ centres.T).argmax(axis=1) for part in np.array_split(rows, len(rows) // 8192 + 1)])
        order = np.argsort(block, kind="stable")
        rows, block = rows[order], block[order]
        entries, begin = self._entries(rows)
        cell = np.repeat(block, np.diff(begin, append=len(entries))) * len(self.largest) + self.term[entries]
        summary = np.zeros(n * len(self.largest), dtype=np.int64)
        np.maximum.at(summary, cell, self.impact[entries])
        return rows, np.searchsorted(block, np.arange(n), "right"), summary.reshape(n, -1)


def _blocks(texts: DataFrame) -> Iterator[Queries]:
    """Queries in blocks of bounded size."""
    rows = texts.where("text is not null").select("item_id", "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for k in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).toArrow().combine_chunks()
        yield Queries(part["item_id"].combine_chunks(), part["text"])


def rank(docs: DataFrame, texts: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents that share a word with each of ``texts``."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    kinds = [StructField("item", LongType()), StructField("item_id", texts.schema["item_id"].dataType)]
    schema = StructType([*kinds, StructField("doc_id", LongType()), StructField("score", LongType())])
    found = docs.sparkSession.createDataFrame([], schema)
    for number, queries in enumerate(_blocks(texts)):
        if len(queries.vocabulary):
            n, total, holding = statistics(docs, queries.vocabulary)
            shared = docs.sparkSession.sparkContext.broadcast((queries, weights(n, holding)))
            found = found.union(map_batches(docs, _search(shared, n, total, k, number << 32), schema))
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("item_id", "rank", "doc_id", "score")


def _search(shared, n: int, total: int, k: int, offset: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weight = shared.value
        ranking = Ranking(queries, weight, k)
        parts, rows, first = [], 0, 0

        def flush() -> None:
            ids, docs, terms, values = (np.concatenate(x) for x in zip(*parts))
            ranking.search(Shard(first, ids, docs, terms, values, weight))

        for batch in slices(batches, "text"):
            found = postings(batch.column("text"), queries.vocabulary)
            used, doc = np.unique(found.doc, return_inverse=True)
            if not len(used):
                continue
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[used]
            parts.append((ids, doc + rows, found.term, impacts(found, n, total)))
            rows += len(used)
            if sum(len(part[1]) for part in parts) >= SHARD_POSTINGS:
                flush()
                parts, rows, first = [], 0, first + rows
        if parts:
            flush()
        item = np.repeat(np.arange(len(queries.ids)), [len(scores) for scores, _, _ in ranking.best])
        scores, ids = (np.concatenate([best[c] for best in ranking.best]) for c in (0, 1))
        columns = [pa.array(item + offset), queries.ids.take(pa.array(item)), pa.array(ids), pa.array(scores)]
        yield pa.RecordBatch.from_arrays(columns, ["item", "item_id", "doc_id", "score"])

    return run
