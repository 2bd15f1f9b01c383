"""Ranked search against scores of every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from canopia.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or ""))


def brute_force(docs, items, k):
    held = [(doc, words(text)) for doc, text in docs if doc is not None]
    n, total = sum(bool(w) for _, w in held), sum(w.total() for _, w in held)
    out = []
    for item, text in items:
        found = []
        for doc, own in held:
            m = 25 + (75 * own.total() * n) // max(1, total)
            score = 0
            for word, times in words(text).items():
                if own[word]:
                    df = sum(word in w for _, w in held)
                    weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
                    score += times * weight * ((1_000_000_000 * own[word]) // (1000 * own[word] + 8 * m))
            if score > 0:
                found.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("shard", [1, 1 << 21])
def test_ranking_is_exact(spark, monkeypatch, shard):
    draw = random.Random(shard)
    vocabulary = [f"w{k}" for k in range(60)] + ["Äpfel", "ÄPFEL", "7", "x_y", "The"]
    weight = [1 / (k + 1) for k in range(len(vocabulary))]

    def text(n):
        return " ".join(draw.choices(vocabulary, weight, k=n))

    docs = [(k, text(draw.randrange(0, 60))) for k in range(400)]
    docs += [(1000 + k, docs[3][1]) for k in range(30)] + [(5, docs[5][1]), (2000, None), (2001, ""), (None, text(9)), (2002, text(20_000))]
    items = [(k, text(draw.randrange(1, 30))) for k in range(25)] + [(90, None), (91, "-"), (92, "unheard"), (3, "w1 w1 w2")]
    monkeypatch.setattr(lexical_search, "SHARD_POSTINGS", shard)
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 as item", "2 as score").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    got = lexical_search.rank(table, queries, 7).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(docs, items, 7)
    assert lexical_search.rank(table.limit(0), queries).count() == lexical_search.rank(table, queries.limit(0)).count() == 0


def test_queries_in_several_blocks(spark, monkeypatch):
    docs = [(k, f"a b{k % 5} c{k}") for k in range(50)]
    items = [(str(k), f"a b{k} c{k + 7}") for k in range(5)]
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 10)
    got = lexical_search.rank(spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id string, text string"))
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(docs, items, 10)
