"""Document quality by hierarchical empirical Bayes.

A small classifier judges each text by its form. Its verdicts are averaged per
site and per path of a site, and sparse ones are drawn towards the level above:
a path towards its site, a site towards the whole corpus. The share of good
documents found there is the prior of the next document of the same path.

Only the classifier is fitted on a bounded sample of labelled rows
(``sample_rows``); the site and path averages cover every document. Null texts
count as empty, and null sites or paths form groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopia.llm import logistic
from canopia.llm.storage import look_up, map_batches, stored, unused, with_fields
from canopia.llm.words import VISIBLE, slices, split, text_bytes, word_hashes

#: Kinds of bytes whose shares describe a text.
KINDS = np.zeros((5, 256), dtype=bool)
KINDS[0, 65:91] = KINDS[1, 48:58] = KINDS[2, 97:123] = KINDS[3, 128:] = True
KINDS[4, [ord(c) for c in "!#$%&*+/<=>@\\^_|~"]] = True


def total(marks: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Number of marks in each of the consecutive ranges that ``ends`` bounds."""
    return np.diff(np.concatenate([[0], np.cumsum(marks)])[ends])


def form(texts: pa.Array) -> np.ndarray:
    """One row per text: shares of byte kinds, repetition, word length and size."""
    data, offsets = text_bytes(texts)
    size = np.maximum(np.diff(offsets), 1)
    words = split(texts, VISIBLE)
    hashes, count = word_hashes(words), np.diff(words.bounds)
    text = np.repeat(np.arange(len(count)), count)
    shares = [total(kind[data], offsets) / size for kind in KINDS]
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])])[: len(hashes)]
    distinct = np.array([len(np.unique(hashes[a:b])) for a, b in zip(words.bounds, words.bounds[1:])])
    some = np.maximum(count, 1)
    long = total(VISIBLE[data], offsets) / some
    return np.column_stack([*shares, total(again, words.bounds) / some, distinct / some, np.minimum(long, 40), np.log1p(count)])


def _form_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", 1 << 20):
        rows = pa.array(form(batch.column("text")).tolist(), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("label"), rows], ["label", "form"])


def fit_classifier(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> logistic.Logistic:
    """Fit on up to ``sample_rows`` labelled documents, those whose ids have the smallest hashes."""
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.col("label").cast("double"), "text")
    rows = map_batches(texts, _form_batches, "label double, form array<double>").collect()
    forms = np.array([row.form for row in rows]).reshape(len(rows), len(KINDS) + 4)
    return logistic.fit(forms, np.array([row.label for row in rows]))


def evidence(docs: DataFrame, model: logistic.Logistic, name: str = "log_odds") -> DataFrame:
    """Add the log odds of good quality from the text alone, as column ``name``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 20):
            odds = np.clip(model.bias + form(batch.column("text")) @ model.weights, -20, 20)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(odds)], [*batch.schema.names, name])

    return map_batches(docs, run, with_fields(docs, f"{name} double"))


def _share(total: Column, n: Column, prior: Column, weight: float) -> Column:
    return (total + weight * prior) / (n + weight)


def _logit(p: Column) -> Column:
    return F.log(p / (1 - p))


def judge(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang", weight: float = 50.0) -> DataFrame:
    """Add ``quality_score``, the posterior probability of good quality, to every row of ``docs``.

    ``weight`` is the number of documents that the level above counts for.
    """
    docs = docs.drop("quality_score")
    model = fit_classifier(docs, labels)
    good = 1 / (1 + F.exp(-F.col("log_odds")))
    paths = evidence(docs.select("text", F.col(site).alias("site"), F.col(path).alias("path")), model)
    paths = stored(paths.groupBy("site", "path").agg(F.sum(good).alias("good"), F.count("*").alias("n")), "site-quality")
    everything = paths.agg(F.sum("good").alias("all_good"), F.sum("n").alias("all_n"))
    sites = paths.groupBy("site").agg(F.sum("good").alias("site_good"), F.sum("n").alias("site_n"))
    sites = sites.withColumnRenamed("site", "own").crossJoin(F.broadcast(everything))  # one row
    overall = _share(F.col("all_good"), F.col("all_n"), F.lit(0.5), 1.0)
    at_site = _share(F.col("site_good"), F.col("site_n"), overall, weight)
    at_path = _share(F.col("good"), F.col("n"), at_site, weight)
    names = own_site, own_path, shift, odds = [unused(docs, x) for x in ("own_site", "own_path", "shift", "log_odds")]
    shifts = paths.join(sites, F.col("site").eqNullSafe(F.col("own")))
    shifts = shifts.select("site", "path", _logit(at_path) - _logit(overall)).toDF(*names[:3])
    here = F.col(site).eqNullSafe(F.col(own_site)) & F.col(path).eqNullSafe(F.col(own_path))
    judged = look_up(evidence(docs, model, odds), stored(shifts, "quality-shifts"), here)
    score = 1 / (1 + F.exp(-(F.col(odds) + F.coalesce(shift, F.lit(0.0)))))
    return judged.select(*docs.columns, score.alias("quality_score"))
