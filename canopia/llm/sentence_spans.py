"""Removes passages that repeat across documents, by hashing runs of sentences.

From every sentence starts one run: the fewest consecutive sentences that reach
a given number of sentences and of words. Runs with equal words, whatever their
case and punctuation, have equal hashes. Passages without two whole sentences are
covered by runs of stretches, which begin at words chosen by their hash, so that
copies are cut alike wherever they stand. A Spark join over all documents finds
repeated runs. The occurrence with the smallest (doc_id, position) stays; the
sentences of all others are removed.

Counting per hash happens before the shuffle. Runs that make up a thousandth of
all runs or more, at most a thousand different ones, are looked up in a broadcast
table, so no task receives all occurrences of a very common passage. A null text stays null. Equal rows, with the
same id and text, count as one document and keep the same sentences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canopia.llm.storage import map_batches, stored, unused, with_fields
from canopia.llm.words import ALNUM, range_hashes, slices, split, word_hashes

#: A run with at least one in this many of all occurrences is common; so there are at most this many.
MOST_COMMON = 1000
#: A stretch begins at least once in so many words.
WINDOW = 16

_STOP = np.zeros(256, dtype=bool)
_STOP[[ord(c) for c in ".!?"]] = True
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Full stops of Chinese and Japanese, which no white space follows.
_WIDE_STOPS = ["。".encode(), "！".encode(), "？".encode()]


def sentence_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where a sentence may begin: text starts, and behind a full stop or line end."""
    stop = np.zeros(len(data) + 1, dtype=bool)
    stop[1:-1] = _STOP[data[:-1]] & _SPACE[data[1:]] if len(data) else False
    stop[1:] |= data == 10
    if (data == 0xE3).any() or (data == 0xEF).any():
        for raw in _WIDE_STOPS:
            stop[3:] |= (data[:-2] == raw[0]) & (data[1:-1] == raw[1]) & (data[2:] == raw[2])
    stop[offsets] = True
    return np.flatnonzero(stop)


def stretch_starts(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First words of stretches: those of all texts, and of every ``WINDOW`` words in a row that with the least hash."""
    n = max(0, len(hashes) - WINDOW + 1)
    window = np.arange(n)
    least, at = hashes[:n].copy(), window.copy()
    for k in range(1, WINDOW if n else 1):
        less = hashes[k : k + n] < least
        least[less], at[less] = hashes[k : k + n][less], window[less] + k
    at = at[window + WINDOW <= bounds[np.searchsorted(bounds, window, "right")]]  # a window lies in one text
    at = np.unique(at)
    at = at[(at > 0) & (hashes[at] != hashes[at - 1])]  # one word repeated many times is one stretch
    return np.union1d(at, bounds[:-1][np.diff(bounds) > 0])


def sentence_runs(docs: DataFrame, sentences: int, words: int) -> DataFrame:
    """``doc_id, text_id, key, start, stop``: hash and byte range of the run from every sentence and stretch.

    A run of stretches has at least ``words`` words. One more reaches to the end of each text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            found = split(batch.column("text"), ALNUM)
            hashes = word_hashes(found)

            def rows(starts: np.ndarray, first: np.ndarray, least: int, kind: int) -> Iterator[pa.RecordBatch]:
                """Runs of at least ``least`` parts; the last entry of both arrays ends the last part."""
                text = np.searchsorted(found.bounds, first[:-1], "right") - 1
                until = np.searchsorted(first, found.bounds[text + 1])  # first part of the next text
                begin = np.arange(len(first) - 1)
                end = np.maximum(begin + least, np.searchsorted(first, first[:-1] + words))
                ok = end <= until
                begin, end, text, until = begin[ok], end[ok], text[ok], until[ok]
                last = np.append(text[1:] != text[:-1], True)[: len(text)] & (end < until)
                for a, b, k in ((begin, end, text), (begin[last], until[last], text[last])):
                    # runs of sentences and of stretches begin at different bytes, so they must not match each other
                    keys = range_hashes(hashes, first[a], first[b]) ^ np.uint64(kind)
                    stop = np.minimum(starts[b], found.offsets[k + 1])
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("doc_id").take(pa.array(k)),
                            batch.column("text_id").take(pa.array(k)),
                            pa.array(keys.astype(np.int64)),
                            pa.array((starts[a] - found.offsets[k]).astype(np.int64)),
                            pa.array((stop - found.offsets[k]).astype(np.int64)),
                        ],
                        ["doc_id", "text_id", "key", "start", "stop"],
                    )

            starts = sentence_starts(found.data, found.offsets)
            first = np.searchsorted(found.starts, starts)  # first word of each sentence
            filled = np.concatenate([first[1:] > first[:-1], [True]]) if len(first) else first.astype(bool)
            yield from rows(starts[filled], first[filled], sentences, 0)
            first = stretch_starts(hashes, found.bounds)
            starts = found.starts[first]
            opening = np.isin(first, found.bounds)
            starts[opening] = found.offsets[np.searchsorted(found.bounds, first[opening], "right") - 1]
            yield from rows(np.append(starts, len(found.data)), np.append(first, len(hashes)), 1, 1)

    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_id"), "text")
    return map_batches(docs, run, "doc_id long, text_id long, key long, start long, stop long")


def remove_repeats(docs: DataFrame, sentences: int = 2, words: int = 15) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``, and ``n_removed``, the bytes that went."""
    docs = docs.drop("n_removed")
    runs = stored(sentence_runs(docs, sentences, words), "sentence-runs")
    place = F.struct("doc_id", "text_id", "start")
    shared = runs.groupBy("key").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1")
    shared = stored(shared, "shared-runs")
    is_common = F.col("n") * MOST_COMMON >= runs.count()
    common = F.broadcast(shared.where(is_common))
    rare = runs.join(common, "key", "left_anti").join(shared.where(~is_common), "key")
    again = runs.join(common, "key").unionByName(rare).where(place > F.col("kept"))
    doc, text, found = (unused(docs, name) for name in ("cut_doc", "cut_text", "cuts"))
    cuts = again.groupBy("doc_id", "text_id").agg(F.collect_set(F.struct("start", "stop"))).toDF(doc, text, found)
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(doc)) & (F.xxhash64("text") == F.col(text))
    joined = docs.join(cuts, same, "left").drop(doc, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            texts, removed = batch.column("text"), np.zeros(batch.num_rows, dtype=np.int64)
            cuts = batch.column(found).to_pylist()
            if any(cuts):
                texts = texts.to_pylist()
                for k, own in enumerate(cuts):
                    if own:
                        raw, kept, at = texts[k].encode("utf-8"), [], 0
                        for cut in sorted(own, key=lambda c: (c["start"], c["stop"])):
                            kept.append(raw[at : max(at, cut["start"])])
                            at = max(at, cut["stop"])
                        rest = b"".join([*kept, raw[at:]])
                        texts[k], removed[k] = rest.decode("utf-8"), len(raw) - len(rest)
                texts = pa.array(texts, pa.string())
            columns = [texts if x == "text" else batch.column(x) for x in batch.schema.names if x != found]
            names = [x for x in batch.schema.names if x != found]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed)], [*names, "n_removed"])

    return map_batches(joined, run, with_fields(docs, "n_removed long"))
