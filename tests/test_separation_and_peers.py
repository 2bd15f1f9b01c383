"""Silhouettes, nearest series, monthly fits and price indexes against plain recounts."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from conftest import table_dirs
from pyspark.sql import functions as F

from canopia.operators import peers
from canopia.operators.silhouette import silhouette
from canopia.plans import feed_jobs, fit_jobs, model_reports, monthly
from canopia.sources.tables import read_table


def brute_silhouette(x, labels):
    d = np.abs(x[:, None] - x[None]).sum(axis=2)
    scores = defaultdict(list)
    for k, own in enumerate(labels):
        mine = labels == own
        others = [d[k, labels == c].mean() for c in set(labels.tolist()) - {int(own)}]
        a = d[k, mine].sum() / max(1, mine.sum() - 1)
        b = min(others, default=0)
        scores[int(own)].append((b - a) / max(a, b) if mine.sum() > 1 and others and max(a, b) > 0 else 0.0)
    return {c: (len(s), sum(s) / len(s), sum(v < 0 for v in s)) for c, s in scores.items()}


@pytest.mark.parametrize("clusters", [1, 4])
def test_silhouette(spark, clusters):
    draw = np.random.default_rng(clusters)
    x = draw.integers(0, 12, size=(150, 5)).astype(float)
    labels = draw.integers(0, clusters, size=150) * 3 + 2
    labels[7] = 40  # alone in its cluster, unless there is one cluster only
    if clusters == 1:
        labels[7] = 2
    rows = [(k, int(c), v.tolist()) for k, (c, v) in enumerate(zip(labels, x))]
    table = spark.createDataFrame(rows, "point_id long, centroid_id int, features array<double>")
    got = {r[0]: tuple(r)[1:] for r in silhouette(table.repartition(5)).collect()}
    want = brute_silhouette(x, labels)
    assert got.keys() == want.keys()
    for c in want:
        assert got[c][::2] == want[c][::2] and math.isclose(got[c][1], want[c][1], abs_tol=1e-9)
    assert silhouette(table.limit(0)).count() == 0


def test_silhouette_of_the_stored_model(spark, data_root):
    for folder in table_dirs(data_root):
        rows = model_reports.assigned_points(spark, folder).select("centroid_id", "features").collect()
        want = brute_silhouette(np.array([r.features for r in rows]), np.array([r.centroid_id for r in rows]))
        for r in model_reports.cluster_silhouette(spark, folder).collect():
            assert (r.points, r.misplaced) == want[r.centroid_id][::2] and math.isclose(r.silhouette, want[r.centroid_id][1], abs_tol=1e-9)


def brute_peers(series, k):
    names, x = [s for s, _ in series], np.array([v for _, v in series])
    out = []
    for i, name in enumerate(names):
        d = np.zeros(len(names))
        for j in range(x.shape[1]):
            d += np.abs(x[i, j] - x[:, j])
        found = sorted((d[j], names[j]) for j in range(len(names)) if j != i)[:k]
        out += [(name, rank, peer, distance) for rank, (distance, peer) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("shard", [20, 8192])
def test_peers_with_copies_and_ties(spark, monkeypatch, shard):
    monkeypatch.setattr(peers, "SHARD_ROWS", shard)
    draw = np.random.default_rng(shard)
    x = np.concatenate([draw.normal(c, 2, size=(60, 4)).round() for c in (0, 30, 90)])
    x[5:40] = x[5]
    series = [(f"S{k:03d}", v.tolist()) for k, v in enumerate(x)]
    table = spark.createDataFrame(series, "symbol string, features array<double>")
    assert sorted(map(tuple, peers.nearest_peers(table, 4).collect())) == brute_peers(series, 5)
    few = peers.nearest_peers(table.limit(3), 4).collect()
    assert len(few) == 6 and peers.nearest_peers(table.limit(0), 4).count() == 0


def test_stock_peers(spark, data_root):
    folder = table_dirs(data_root)[0]
    series = [tuple(r) for r in feed_jobs.build_series_vectors(spark, folder).collect()]
    assert sorted(map(tuple, feed_jobs.stock_peers(spark, folder).collect())) == brute_peers(series, 5)


def test_each_month_is_fitted_alone(spark, data_root, tmp_path):
    folder = table_dirs(data_root)[0]
    got = {r.month: r for r in monthly.monthly_refit_check(spark, folder).collect()}
    series = read_table(spark, folder, "monthly_series")
    assert len(got) == 2
    for month, r in got.items():
        alone = str(tmp_path / month)
        own = series.where(F.col("month") == month).select(F.col("series_id").alias("point_id"), "name", "features")
        own.write.parquet(f"{alone}/stock_vectors.parquet")
        for table in ("saved_canopies", "saved_centroids"):
            read_table(spark, folder, table).write.parquet(f"{alone}/{table}.parquet")
        fresh = {x.k: x for x in fit_jobs.choose_k_by_cost(spark, alone, ks=[5]).collect()}[5]
        stored = model_reports.assigned_points(spark, alone).agg(F.avg("distance")).first()[0]
        assert r.points == model_reports.assigned_points(spark, alone).count()
        assert math.isclose(r.stored_cost, stored, rel_tol=1e-9)
        assert r.fresh_clusters == fresh.clusters and math.isclose(r.fresh_cost, fresh.cost / r.points, rel_tol=1e-9)
    assert all(r.fresh_cost is None and r.fresh_clusters == 0 for r in monthly.monthly_refit_check(spark, folder, 1, 1.0).collect())


def test_price_index(spark, data_root):
    folder = table_dirs(data_root)[0]
    centroid = {r.symbol: r.centroid_id for r in feed_jobs.label_tick_series_with_saved_model(spark, folder).collect()}
    closes = {(r.symbol, r.trade_date): r for r in feed_jobs.daily_close(spark, folder).collect()}
    days = sorted({d for _, d in closes if d.weekday() < 5})
    groups = defaultdict(list)
    for symbol, c in centroid.items():
        for day in days:
            now = closes[symbol, day]
            groups[c, day].append((now.close / closes[symbol, days[0]].close, now.volume))
    got = {(r.centroid_id, r.trade_date): r for r in feed_jobs.cluster_price_index(spark, folder).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        assert (got[key].stocks, got[key].volume) == (len(rows), sum(v for _, v in rows))
        assert math.isclose(got[key].level, 100 * sum(c for c, _ in rows) / len(rows), rel_tol=1e-9)
