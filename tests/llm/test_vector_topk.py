"""Exact search by inner product against all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest

from canopia.llm import vector_topk

SCHEMA = "vec_id long, embedding array<float>, label int, codes int"


def brute_force(rows, queries, k):
    def codes(v):
        return [math.floor(256 * x) for x in v]

    usable = [(i, codes(v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, q in usable:
        if i in queries:
            scored = [(-sum(a * b for a, b in zip(q, v)), j) for j, v in usable if j != i and len(v) == len(q)]
            out += [(i, rank, j, -s) for rank, (s, j) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize(("parts", "shard_rows"), [(1, 1000), (2, 60), (3, 1000)])
def test_every_result_is_exact(spark, parts, shard_rows):
    draw = np.random.default_rng(parts)
    values = draw.normal(size=(300, 7)).astype(np.float32)
    values[50:90] = values[10]  # many copies, some of them queries
    values[90:100] = 0
    values[100:110] = -values[100]
    values[110] *= 1e5
    rows = [(k, v.tolist()) for k, v in enumerate(values)]
    rows += [(300, None), (304, []), (308, [1.0, None]), (312, [float("nan")] * 7), (316, [float("inf")] * 7)]
    rows += [(320, [1.0]), (321, [-2.5]), (324, [3.0]), (None, [1.0])]
    table = spark.createDataFrame([(*row, 0, 0) for row in rows], SCHEMA)
    got = vector_topk.search(table, table.where("vec_id % 4 = 0"), 5, parts=parts, shard_rows=shard_rows, gathered=parts * 4)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, range(0, 400, 4), 5)


def test_empty_tables_and_extreme_values(spark):
    table = spark.createDataFrame([(0, [3e38, 1.0], 0, 0), (1, [3e38, 2.0], 0, 0), (2, [-3e38, 0.0], 0, 0)], SCHEMA)
    assert vector_topk.search(table.limit(0), table).count() == vector_topk.search(table, table.limit(0)).count() == 0
    got = vector_topk.search(table, table).collect()
    assert [r.vec_id for r in sorted(got, key=lambda r: (r.query_id, r.rank))] == [1, 2, 0, 2, 0, 1]
