"""Approximate per-cluster statistics stay within their stated error bounds."""

from __future__ import annotations

import bisect
import os

import duckdb

from canopia.plans import model_reports
from canopia.plans.model_sql import MODEL_CTE
from conftest import table_dirs

TABLES = ["stock_vectors", "saved_canopies", "saved_centroids"]


def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def rank_ok(values, got, q):
    """``got`` is a member value whose rank r satisfies |r - q n| <= 0.01 n + 1."""
    n = len(values)
    lo = bisect.bisect_left(values, got) + 1
    hi = bisect.bisect_right(values, got)
    if lo > hi:
        return False
    target = q * n
    best = min(abs(r - target) for r in (lo, hi, min(max(round(target), lo), hi)))
    return best <= 0.01 * n + 1


def test_distance_quantiles(spark, data_root):
    for folder in table_dirs(data_root):
        rows = duck(folder).sql(MODEL_CTE + "\nSELECT centroid_id, list(distance ORDER BY distance) FROM assigned GROUP BY 1").fetchall()
        exact = dict(rows)
        for r in model_reports.approx_distance_quantiles(spark, folder).collect():
            values = exact[r["centroid_id"]]
            assert r["points"] == len(values)
            assert r["min_distance"] == values[0] and r["max_distance"] == values[-1]
            for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
                assert rank_ok(values, r[col], q), (r["centroid_id"], col)


def test_cluster_medians(spark, data_root):
    for folder in table_dirs(data_root):
        rows = duck(folder).sql(MODEL_CTE + "\nSELECT centroid_id, list(features) FROM assigned GROUP BY 1").fetchall()
        exact = dict(rows)
        for r in model_reports.approx_cluster_medians(spark, folder).collect():
            values = sorted(f[r["p"] - 1] for f in exact[r["centroid_id"]])
            assert r["points"] == len(values)
            assert rank_ok(values, r["median"], 0.5), (r["centroid_id"], r["p"])


def test_distinct_names(spark, data_root):
    for folder in table_dirs(data_root):
        rows = duck(folder).sql(
            MODEL_CTE + "\nSELECT centroid_id, count(*), count(DISTINCT name) FROM assigned GROUP BY 1"
        ).fetchall()
        exact = {c: (n, d) for c, n, d in rows}
        for r in model_reports.approx_distinct_names(spark, folder).collect():
            n, d = exact[r["centroid_id"]]
            assert r["points"] == n
            assert (r["names_approx"] == 0) if d == 0 else abs(r["names_approx"] - d) <= 0.05 * d
