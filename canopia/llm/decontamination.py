"""Removes benchmark passages from training documents with FM-indexes.

A document is contaminated where it repeats a window of consecutive words of a
benchmark item. Every shard, some megabytes of whole documents, gets an FM-index
over its words. The windows are found by backward search, located through
sampled positions, and merged into spans.

Words that no item holds cannot take part in a match, so the index covers the
runs of benchmark words between them. That changes no result.

The benchmark goes to the workers in blocks of bounded size. The documents pass
all blocks in one stage, without a shuffle. Null texts have no words, and items
without words match nothing. An item without an id still counts as
contamination but cannot be named.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopia.llm.phrase_index import PhraseIndex
from canopia.llm.storage import map_batches, with_fields
from canopia.llm.words import ALNUM, Words, slices, split, text_bytes, word_hashes

#: Benchmark text per block, in bytes.
BLOCK_BYTES = 16 << 20
SPAN = pa.struct([("first", pa.int64()), ("last", pa.int64())])


class Phrases:
    """Distinct windows of a block of benchmark items, over a vocabulary of its words."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        words = split(pa.array([text for _, text in items], pa.string()), ALNUM)
        self.vocabulary, symbols = np.unique(word_hashes(words), return_inverse=True)
        windows: dict[tuple[int, ...], set[str | None]] = {}
        for (item, _), a, b in zip(items, words.bounds.tolist(), words.bounds.tolist()[1:]):
            own = (symbols[a:b] + 1).tolist()
            for k in range(max(1, len(own) - window + 1) if own else 0):
                windows.setdefault(tuple(own[k : k + window]), set()).add(item)
        self.items = [sorted(x for x in items if x is not None) for items in windows.values()]
        self.sizes = np.array([len(w) for w in windows], dtype=np.int64)
        self.windows = np.array([[*w, *[0] * (window - len(w))] for w in windows], dtype=np.int64).reshape(-1, window)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the vocabulary from 1, and 0 for all other words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences as (window number, first word) over all texts of ``words``."""
        none = np.zeros(0, dtype=np.int64)
        if not len(self.sizes):
            return none, none
        symbols = self.symbols(word_hashes(words))
        inside = symbols > 0
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = words.bounds[1:-1]
        edges = edges[(edges > 0) & (edges < len(symbols))]
        starts[edges] |= inside[edges]
        ends[edges - 1] |= inside[edges - 1]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
        long = ends - starts >= self.sizes.min()
        starts, sizes = starts[long], (ends - starts)[long]
        if not len(starts):
            return none, none
        word = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        at = np.arange(len(word)) + np.repeat(np.arange(len(sizes)), sizes)  # a 0 ends every run
        text = np.zeros(len(word) + len(sizes), dtype=np.int64)
        text[at] = symbols[word]
        number, position = PhraseIndex(text).find(self.windows, self.sizes)
        return number, word[np.searchsorted(at, position)]


def _merged(first: np.ndarray, last: np.ndarray) -> list[dict]:
    """Union of word ranges as few ranges, in order."""
    out: list[dict] = []
    for a, b in sorted(zip(first.tolist(), last.tolist())):
        if out and a <= out[-1]["last"]:
            out[-1]["last"] = max(out[-1]["last"], b)
        else:
            out.append({"first": a, "last": b})
    return out


def benchmark_blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The benchmark's windows, block by block."""
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    for k in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k)
        yield Phrases([tuple(row) for row in part.collect()], window)


def find_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Add ``n_words``, ``spans`` (hit word ranges, the last word excluded) and ``items`` (ids found).

    Columns of these names are replaced; all others stay.
    """
    out = docs.drop("n_words", "spans", "items")
    schema = with_fields(out, "n_words long, spans array<struct<first:long,last:long>>, items array<string>")
    nothing = F.array().cast("array<struct<first:long,last:long>>")
    out = out.withColumns({"n_words": F.lit(0).cast("long"), "spans": nothing, "items": F.array().cast("array<string>")})
    for phrases in benchmark_blocks(benchmark, window):
        out = map_batches(out, _search(out.sparkSession.sparkContext.broadcast(phrases)), schema)
    return out


def _search(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in slices(batches, "text", 2 << 20):
            words = split(batch.column("text"), ALNUM)
            number, first = phrases.find(words)
            doc = np.searchsorted(words.bounds, first, "right") - 1
            spans, items = batch.column("spans").to_pylist(), batch.column("items").to_pylist()
            order = np.argsort(doc, kind="stable")
            hit, at = np.unique(doc[order], return_index=True)
            for d, own in zip(hit.tolist(), np.split(order, at[1:])):
                begin = first[own] - words.bounds[d]
                begin = np.concatenate([begin, [s["first"] for s in spans[d]]]).astype(np.int64)
                end = first[own] - words.bounds[d] + phrases.sizes[number[own]]
                end = np.concatenate([end, [s["last"] for s in spans[d]]]).astype(np.int64)
                spans[d] = _merged(begin, end)
                found = (phrases.items[k] for k in np.unique(number[own]).tolist())
                items[d] = sorted(set(items[d]).union(*found))
            kept = [x for x in batch.schema.names if x not in ("n_words", "spans", "items")]
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch.column(x) for x in kept),
                    pa.array(np.diff(words.bounds)),
                    pa.array(spans, pa.list_(SPAN)),
                    pa.array(items, pa.list_(pa.string())),
                ],
                [*kept, "n_words", "spans", "items"],
            )

    return run


def remove_spans(found: DataFrame) -> DataFrame:
    """Cut the words of ``spans`` out of ``text``, with what stands between them; null texts stay null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            hit = [k for k, spans in enumerate(batch.column("spans").to_pylist()) if spans]
            texts = batch.column("text")
            if hit:
                words = split(texts, ALNUM)
                data, _ = text_bytes(texts)
                texts = texts.to_pylist()
                for k in hit:
                    keep = np.ones(words.offsets[k + 1] - words.offsets[k], dtype=bool)
                    for span in batch.column("spans")[k].as_py():
                        a, b = words.bounds[k] + span["first"], words.bounds[k] + span["last"] - 1
                        keep[words.starts[a] - words.offsets[k] : words.ends[b] - words.offsets[k]] = False
                    texts[k] = data[words.offsets[k] : words.offsets[k + 1]][keep].tobytes().decode("utf-8")
                texts = pa.array(texts, pa.string())
            yield batch.set_column(batch.schema.get_field_index("text"), "text", texts)

    return map_batches(found, run, found.schema)
