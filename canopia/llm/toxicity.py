"""Toxicity by class-conditional Kneser-Ney models of the letters of words.

Two models, one for toxic and one for ordinary documents, predict each letter of
a word from those before it. They share their backoff counts: in how many
different surroundings a letter sequence occurs anywhere. So a rare
expression is judged by the parts it has in common with known ones, and a word
that neither class knows counts for neither.

Above the letters stands a model of whole words: a word found in several
documents of a class is judged by these, and backs off to its letters otherwise.

A word's evidence is the difference of its two log-likelihoods, that of its
letters taken per letter. A document is described by the mean and the highest evidence of its words, and a
logistic curve, fitted on labelled documents whose words were not counted,
turns these into a probability.

All labelled documents but those set aside for the curve are counted, and the
shared backoff counts cover all documents, labelled or not. Counts are Spark
tables keyed by the 64-bit hash of a sequence, so they grow with the data and no
two sequences share a count. Every distinct word is scored once. Workers look up
the most common sequences and words in broadcast tables of bounded size; the
others are joined. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopia.llm import logistic
from canopia.llm.byte_bpe import gather
from canopia.llm.storage import look_up, map_batches, stored
from canopia.llm.words import ALNUM, Words, mix, slices, split, word_hashes

ORDER = 6
DISCOUNT = 0.75
#: Words in no more documents of a class than this are judged by their letters alone.
WORD_DISCOUNT = 2
#: At most this many entries of a table are sent to every task.
MOST_COMMON = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Letters:
    """Letters of some words, each word between a start and an end mark."""

    def __init__(self, words: Words):
        sizes = words.ends - words.starts
        self.firsts = np.cumsum(sizes + 2) - (sizes + 2)
        self.sizes = sizes + 2
        self.place = np.arange(self.sizes.sum()) - np.repeat(self.firsts, self.sizes)
        letters = np.ones(len(self.place), dtype=np.uint64)
        inner = (self.place > 0) & (self.place < np.repeat(self.sizes, self.sizes) - 1)
        letters[inner] = gather(words.data, words.starts, sizes)
        letters[self.firsts + self.sizes - 1] = 2
        self.letters = letters

    def sequences(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per length: hashes of the sequences that end at each letter, of their beginnings and of their ends."""
        before = mix(self.letters * _FACTOR)
        for n in range(2, ORDER + 1):
            now, context = np.zeros_like(before), np.zeros_like(before)
            now[1:] = mix(before[:-1] * _FACTOR + self.letters[1:])
            context[1:] = before[:-1]
            yield n, now, context, before
            before = now


def count_words(docs: DataFrame) -> DataFrame:
    """``word, docs, toxic, ordinary``: in how many documents a word occurs, and in how many of each class.

    Documents whose ``toxic`` is null count for neither class.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            words = split(batch.column("text"), ALNUM)
            hashes, sizes = word_hashes(words), np.diff(words.bounds)
            text = np.repeat(np.arange(len(sizes)), sizes)
            # a word counts once per document
            _, once = np.unique(mix(hashes + text.astype(np.uint64) * _FACTOR), return_index=True)
            label = batch.column("toxic").fill_null(-1).to_numpy(zero_copy_only=False)[text[once]]
            _, first, group = np.unique(hashes[once], return_index=True, return_inverse=True)
            counts = [np.bincount(group, weights=w, minlength=len(first)) for w in (label > -2, label == 1, label == 0)]
            starts, sizes = words.starts[once[first]], (words.ends - words.starts)[once[first]]
            ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()).buffers()[1]
            names = pa.StringArray.from_buffers(len(first), ends, pa.py_buffer(gather(words.data, starts, sizes)))
            columns = [names, *(pa.array(c.astype(np.int64)) for c in counts)]
            yield pa.RecordBatch.from_arrays(columns, ["word", "docs", "toxic", "ordinary"])

    docs = docs.select("text", F.col("toxic").cast("int"))
    found = map_batches(docs, run, "word string, docs long, toxic long, ordinary long")
    return found.groupBy("word").agg(*(F.sum(name).alias(name) for name in ("docs", "toxic", "ordinary")))


def count_sequences(words: DataFrame) -> DataFrame:
    """``seq, n, opens, context, ending, toxic, ordinary, words``: how often a sequence of ``n`` letters occurs in each class.

    ``opens`` tells whether it starts a word, ``context`` is the sequence
    without its last letter, ``ending`` that without its first, and ``words``
    counts its places in different words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word"):
            letters = Letters(split(batch.column("word"), ALNUM))
            both = [np.repeat(batch.column(name).to_numpy(), letters.sizes) for name in ("toxic", "ordinary")]
            for n, now, context, ending in letters.sequences():
                whole = np.flatnonzero(letters.place >= n - 1)
                seq, first, group = np.unique(now[whole], return_index=True, return_inverse=True)
                first = whole[first]
                counts = [np.bincount(group, weights=w[whole], minlength=len(seq)).astype(np.int64) for w in both]
                counts.append(np.bincount(group, minlength=len(seq)))
                hashes = [x.astype(np.int64) for x in (seq, context[first], ending[first])]
                columns = [hashes[0], np.full(len(seq), n, np.int32), letters.place[first] == n - 1, *hashes[1:], *counts]
                names = ["seq", "n", "opens", "context", "ending", *kinds]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)

    kinds = ["toxic", "ordinary", "words"]
    schema = "seq long, n int, opens boolean, context long, ending long, toxic long, ordinary long, words long"
    same = [F.first(name).alias(name) for name in ("n", "opens", "context", "ending")]
    found = map_batches(words.select("word", "toxic", "ordinary"), run, schema)
    return found.groupBy("seq").agg(*same, *(F.sum(kind).alias(kind) for kind in kinds))


def sequence_evidence(counts: DataFrame) -> DataFrame:
    """``seq, words, evidence``: difference of the log-likelihoods of a sequence's last letter.

    Only for the longest sequence known at a letter: ``ORDER`` letters, or all
    since the start of the word.
    """
    kinds = ("toxic", "ordinary", "around")
    counts = stored(counts, "letter-counts")
    around = counts.groupBy(F.col("ending").alias("seq")).agg(F.count("*").alias("around"))
    counts = counts.join(around, "seq", "left").fillna(0, ["around"])
    context = Window.partitionBy("context")  # one row per letter that can follow
    totals = {f"{k}_total": F.sum(k).over(context) for k in kinds}
    facts = stored(counts.withColumns(totals | {f"{k}_kinds": F.count_if(F.col(k) > 0).over(context) for k in kinds}), "letter-contexts")

    def predict(kind: str, backoff: Column) -> Column:
        """Discounted share of the sequence in its context, and what the context leaves to the backoff."""
        total = F.greatest(F.col(f"{kind}_total"), F.lit(1))
        rest = F.when(F.col(f"{kind}_kinds") > 0, DISCOUNT * F.col(f"{kind}_kinds") / total).otherwise(1.0)
        return F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / total + F.least(F.greatest(rest, F.lit(1e-6)), F.lit(1.0)) * backoff

    out = shorter = None
    for n in range(2, ORDER + 1):
        level = facts.where(F.col("n") == n)
        if shorter is None:
            level = level.withColumn("backoff", F.lit(1 / 64))
        else:
            level = level.join(shorter.select(F.col("seq").alias("ending"), F.col("shared").alias("backoff")), "ending")
        backoff = F.col("backoff")
        evidence = F.log(predict("toxic", backoff)) - F.log(predict("ordinary", backoff))
        level = level.select("seq", "words", "opens", predict("around", backoff).alias("shared"), evidence.alias("evidence"))
        shorter = stored(level, f"letters-{n}")
        top = (shorter if n == ORDER else shorter.where("opens")).select("seq", "words", "evidence")
        out = top if out is None else out.union(top)
    return out


def most_common(table: DataFrame, key: str, count: str) -> tuple[Broadcast, DataFrame]:
    """``evidence`` by ``key``: sorted arrays of the most common entries for every task, and a table of all others."""
    level = F.floor(F.log2(count))
    least, held = 64, 0
    for row in sorted(table.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > MOST_COMMON:
            break
        least = row.level
    common = table.where(level >= least).select(key, "evidence").toArrow()
    keys, values = common.column(key).to_numpy(), common.column("evidence").to_numpy().astype(np.float32)
    order = np.argsort(keys)
    # an entry behind the last, so that every search ends at one
    arrays = np.append(keys[order], np.int64(2**63 - 1)), np.append(values[order], np.float32(np.nan))
    return table.sparkSession.sparkContext.broadcast(arrays), table.where(level < least)


def find(shared: Broadcast, wanted: np.ndarray) -> np.ndarray:
    """Evidence of each wanted key, NaN for those that are not among the most common."""
    keys, values = shared.value
    at = np.searchsorted(keys, wanted)
    return np.where(keys[at] == wanted, values[at], np.nan).astype(np.float64)


def whole_words(words: DataFrame, letters: Column) -> Column:
    """Evidence of words from their documents per class, given that of their letters.

    What the discount takes from a class is dealt out by the share of all
    documents that hold a word, the same for both classes.
    """
    kinds = ("toxic", "ordinary")
    sums = [F.sum(name) for name in ("docs", *kinds)] + [F.sum(F.least(F.col(kind), F.lit(WORD_DISCOUNT))) for kind in kinds]
    everywhere, *rest = (float(x or 1) for x in words.agg(*sums).first())
    shared = F.col("docs") / everywhere

    def predict(kind: str, total: float, taken: float, backoff: Column) -> Column:
        return F.greatest(F.col(kind) - WORD_DISCOUNT, F.lit(0)) / total + taken / total * backoff

    return F.log(predict("toxic", rest[0], rest[2], shared * F.exp(letters))) - F.log(predict("ordinary", rest[1], rest[3], shared))


def word_evidence(words: DataFrame) -> DataFrame:
    """``word, docs, evidence``: hash of each word, its documents, and its evidence."""
    shared, others = most_common(stored(sequence_evidence(count_sequences(words)), "letter-evidence"), "seq", "words")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "word", 2 << 20):
            found = split(batch.column("word"), ALNUM)
            letters = Letters(found)
            longest = np.zeros(len(letters.place), dtype=np.int64)
            for n, now, _, _ in letters.sequences():
                top = letters.place >= n - 1 if n == ORDER else letters.place == n - 1
                longest[top] = now[top]
            judged = letters.place > 0  # all but the start marks
            longest, sizes = longest[judged], letters.sizes - 1
            seqs, group = np.unique(longest, return_inverse=True)
            values = find(shared, seqs)[group]
            bounds, open_ = np.concatenate([[0], np.cumsum(sizes)]), np.isnan(values)
            total = np.add.reduceat(np.nan_to_num(values), bounds[:-1])
            ends = np.concatenate([[0], np.cumsum(open_)])[bounds]
            rare = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(longest[open_]))
            counts = [batch.column(name) for name in ("docs", "toxic", "ordinary")]
            columns = [pa.array(word_hashes(found).astype(np.int64)), *counts, pa.array(sizes), pa.array(total), rare]
            yield pa.RecordBatch.from_arrays(columns, ["word", "docs", "toxic", "ordinary", "size", "total", "rare"])

    schema = "word long, docs long, toxic long, ordinary long, size long, total double, rare array<long>"
    found = stored(map_batches(words, run, schema), "common-letters")
    rest = found.where(F.size("rare") > 0)
    more = rest.select("word", F.explode("rare").alias("seq")).join(others.hint("merge"), "seq").groupBy("word").agg(F.sum("evidence").alias("more"))
    found = found.where(F.size("rare") == 0).withColumn("more", F.lit(0.0)).unionByName(rest.join(more, "word"))
    letters = (F.col("total") + F.col("more")) / F.col("size")
    return found.select("word", "docs", whole_words(words, letters).alias("evidence"))


def describe(docs: DataFrame, evidence: DataFrame) -> DataFrame:
    """``doc_id, mean, most``: mean and highest evidence of each document's words, 0 without words."""
    shared, others = most_common(evidence, "word", "docs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 8 << 20):
            words = split(batch.column("text"), ALNUM)
            own, group = np.unique(word_hashes(words).astype(np.int64), return_inverse=True)
            found, sizes = find(shared, own)[group], np.diff(words.bounds)
            total = np.diff(np.concatenate([[0], np.cumsum(np.nan_to_num(found))])[words.bounds])
            highest = np.append(np.where(np.isnan(found), -np.inf, found), 0)
            most = np.where(sizes > 0, np.maximum.reduceat(highest, words.bounds[:-1]), 0)
            open_ = np.isnan(found)
            pairs = np.repeat(np.arange(len(sizes)), sizes)[open_] * max(1, len(own)) + group[open_]
            pairs, n = np.unique(pairs, return_counts=True)
            text, word = np.divmod(pairs, max(1, len(own)))
            rare = pa.StructArray.from_arrays([pa.array(own[word]), pa.array(n.astype(np.int64))], ["word", "n"])
            rare = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)), pa.int32()), rare)
            columns = [batch.column("row"), batch.column("doc_id"), pa.array(sizes.astype(np.int64)), pa.array(total), pa.array(most), rare]
            yield pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "size", "total", "most", "rare"])

    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    schema = "row long, doc_id long, size long, total double, most double, rare array<struct<word:long,n:long>>"
    found = stored(map_batches(docs, run, schema), "common-evidence")
    rare = found.select("row", F.inline("rare")).join(others.hint("merge"), "word")
    rare = rare.groupBy("row").agg(F.sum(F.col("n") * F.col("evidence")).alias("more"), F.max("evidence").alias("top"))
    mean = (F.col("total") + F.coalesce("more", F.lit(0.0))) / F.greatest("size", F.lit(1))
    return found.join(rare, "row", "left").select("doc_id", mean.alias("mean"), F.greatest("most", "top").alias("most"))


def score(docs: DataFrame, labels: DataFrame, sample_rows: int = 200_000) -> DataFrame:
    """``doc_id, score``: probability that a document is toxic, for every row of ``docs``.

    ``labels`` has ``doc_id, toxic``. A quarter of them is set aside for the
    final curve, which is fitted on up to ``sample_rows`` of these, those whose
    ids have the smallest hashes; the words of all others are counted.
    """
    labels = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long"), "toxic").dropDuplicates(["doc_id"])
    aside = F.crc32(F.hex("doc_id")) % 4 == 0
    taught = labels.where(~aside).select(F.col("doc_id").alias("taught"), "toxic")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    words = stored(count_words(look_up(texts, taught, F.col("doc_id") == F.col("taught"))), "words")
    described = stored(describe(docs, stored(word_evidence(words), "word-evidence")), "toxicity-evidence")
    sample = labels.where(aside).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    known = described.join(sample, "doc_id").select("mean", "most", F.col("toxic").cast("double")).toArrow()
    known = np.column_stack([column.to_numpy() for column in known.columns])
    curve = logistic.fit(known[:, :2], known[:, 2])
    odds = F.lit(curve.bias) + F.col("mean") * float(curve.weights[0]) + F.col("most") * float(curve.weights[1])
    return described.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"))
