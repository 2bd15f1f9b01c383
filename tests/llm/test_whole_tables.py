"""Corpus operators on tables with clashing columns, hot keys and republished pages, and the whole pipeline."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

import corpus_pipeline
from canopia.llm import chat_roles, quality, sentence_spans, site_text, storage, vector_graph

TAKEN = ["cuts", "cut_doc", "row", "part", "other_part", "site", "path", "shift", "log_odds", "own_site", "host", "templates", "n", "key"]


def with_taken(df):
    return df.selectExpr("*", *(f"'mine' as {name}" for name in TAKEN))


@pytest.mark.parametrize("broadcast", [0, 1 << 19])
def test_columns_of_the_input_stay(spark, monkeypatch, broadcast):
    monkeypatch.setattr(storage, "BROADCAST_VALUES", broadcast)
    docs = spark.createDataFrame([(k, f"Some text number {k}. It says little.", "en", None) for k in range(30)], "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(30)], "doc_id long, quality int")
    pages = spark.createDataFrame([(k, "http://a.example/", f"<p>Text {k}") for k in range(12)], "page_id long, url string, html string")
    turns = spark.createDataFrame([(k, 0, "user", "Hi") for k in range(5)], "conv_id long, turn int, role string, text string")
    for given, run in [
        (docs, lambda df: quality.judge(df, labels)),
        (docs, sentence_spans.remove_repeats),
        (pages, site_text.extract),
        (turns, chat_roles.format_chat),
    ]:
        given = with_taken(given)
        rows = run(given).collect()
        assert len(rows) == given.count()
        assert all(row[name] == "mine" for row in rows for name in TAKEN)


def test_republished_articles_stay(spark):
    body = "<article><h1>Flood</h1><p>The river rose overnight.</p><p>Many roads are closed.</p></article>"
    pages = [(k, "http://a.example/", f"{body}<footer>Copy {k}</footer>") for k in range(12)]
    edited = "<article><h1>Flood</h1><p>The river rose overnight.</p><p>Many roads are closed.</p><p>{}</p></article>"
    pages += [(100 + k, "http://b.example/", edited.format(f"Update {k}")) for k in range(12)]
    got = {r.page_id: r.text for r in site_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    whole = "Flood\nThe river rose overnight.\nMany roads are closed."
    assert all(got[k] == whole for k in range(12))
    assert all(got[100 + k] == f"{whole}\nUpdate {k}" for k in range(12))


@pytest.mark.parametrize("size", [1e-25, 1e25])
def test_graph_search_at_any_size(spark, size):
    values = np.random.default_rng(1).normal(size=(80, 6))
    rows = [(k, (v * size).tolist()) for k, v in enumerate(values)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    near = {(r.query_id, r.vec_id) for r in vector_graph.nearest(table, table, 1).collect()}
    best = np.where(np.eye(80, dtype=bool), -2, unit @ unit.T).argmax(axis=1)
    assert len(near & set(enumerate(best.tolist()))) >= 72


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the vocabulary")
def test_pipeline(spark, tmp_path):
    """All text is made up for the test."""
    draw = random.Random(2)
    words = ["".join(draw.choices("abcdeilmnorstu", k=draw.randrange(2, 9))) for _ in range(3000)]

    def prose(n):
        return " ".join(" ".join(draw.choices(words, k=12)).capitalize() + "." for _ in range(n))

    good = [prose(12) for _ in range(60)]
    bad = ["$$$ 7777 @@ ## $$$ %% 99 " * 20 + str(k) for k in range(60)]
    leak, copied = prose(3), prose(8)
    docs = [*good, *bad, good[0], good[1] + " More.", good[2] + " " + leak, prose(9) + " " + copied, prose(9) + " " + copied]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    rows = [(k, t, "en", f"site{k % 3}", len(t)) for k, t in enumerate(docs)] + [(900, None, None, None, None)]
    labels = [(k, int(k < 60)) for k in range(120)]
    for name, table in {
        "documents": spark.createDataFrame(rows, schema),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame([(1, leak)], "item_id long, text string"),
    }.items():
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(range(3, 60)) <= set(got) and not set(range(60, 120)) & set(got)
    assert len({0, 120} & set(got)) == len({1, 121} & set(got)) == 1
    sizes = [got[k].n_tokens for k in (123, 124)]
    assert min(sizes) < 0.7 * max(sizes)
    assert all(r.n_tokens == len(r.ids) for r in got.values())
    for table in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tmp_path}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/empty/{table}.parquet")
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0


def test_facts_beyond_the_broadcast_size_are_not_gathered(spark, monkeypatch):
    monkeypatch.setattr(storage, "BROADCAST_VALUES", 0)
    docs, labels = spark.range(50), spark.range(0, 50, 2).selectExpr("id as own", "id * 10 as value")
    joined = storage.look_up(docs, labels, docs.id == labels.own)
    found = joined.select("id", "value").collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == [(k, None if k % 2 else k * 10) for k in range(50)]
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
