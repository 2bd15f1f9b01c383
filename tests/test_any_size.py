"""Results that must not depend on how many canopies there are or how rows are spread."""

from __future__ import annotations

import numpy as np

from canopia.functions.vectors import CenterSet
from canopia.operators import kmeans
from canopia.operators.canopy import CANDIDATE_SCHEMA, merge_canopies
from canopia.operators.kmeans import Model, fit, fit_many, merged_means, nearest_canopy
from canopia.operators.nearest import nearest_and_lead


def test_thousands_of_canopies_merge_like_brute_force(spark):
    draw = np.random.default_rng(1)
    x = draw.uniform(0, 100, size=(9000, 3)).round(1)
    weight = draw.integers(1, 9, size=len(x))
    radius, leaders, want = 4.5, np.zeros((0, 3)), []
    for k, v in enumerate(x):
        near = np.flatnonzero(np.abs(leaders - v).sum(axis=1) < radius)
        if len(near):
            want[near[0]][2] += int(weight[k])
        else:
            leaders = np.vstack([leaders, v])
            want.append([len(leaders), k, int(weight[k])])
    assert len(want) > 5000
    rows = [(k, 0, v.tolist(), int(w)) for k, (v, w) in enumerate(zip(x, weight))]
    merged = merge_canopies(spark.createDataFrame(rows, CANDIDATE_SCHEMA).repartition(3), radius, 3)
    got = sorted([r.canopy_id, r.leader_id, r.weight] for r in merged.collect())
    assert got == want
    points = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x[:500])], "point_id long, features array<double>")
    near = {r.point_id: r.canopy_id for r in nearest_canopy(points, merged, 2000).collect()}
    assert near == {k: int(np.abs(leaders - v).sum(axis=1).argmin()) + 1 for k, v in enumerate(x[:500])}


def test_centroids_do_not_depend_on_the_order_of_addition(spark, monkeypatch):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(3000, 4)) * [1, 1e-3, 100, 7]
    rows = [(1, 1 if k % 3 else 2, v.tolist()) for k, v in enumerate(x)]
    table = spark.createDataFrame(rows, "canopy_id int, own int, features array<double>")
    seeds = CenterSet(tuple(range(1, 6)), tuple(tuple(v) for v in x[:5].tolist()), (1,) * 5)
    model = Model(CenterSet((1,), ((0.0,) * 4,)), seeds)
    found = []
    for parts, limit in ((1, 1 << 16), (7, 1 << 16), (5, 0)):
        monkeypatch.setattr(kmeans, "DRIVER_MERGE_ROWS", limit)
        found.append(fit(table.repartition(parts, "features"), model, 4, max_iter=20).history)
    assert found[0] == found[1] == found[2]
    first = [v for t, c, _, v, _ in found[0] if t == 1]
    near = np.abs(x[:, None] - x[None, :5]).sum(axis=2).argmin(axis=1)
    assert np.allclose(first, [x[near == c].mean(axis=0) for c in range(5)], rtol=1e-12, atol=1e-12)
    together = fit_many(table, {1: model, 2: model}, 4, own="own")
    for key in (1, 2):
        assert together[key].model == fit(table.where(f"own = {key}"), model, 4).model


def test_partial_sums_come_from_all_tasks_at_once(spark):
    parts = spark.range(0, 40, numPartitions=20).selectExpr(
        "cast(id % 2 as int) centroid_id", "1 canopy_id", "1L n", "array(id, 0L) sums"
    )
    spark.sparkContext.setJobGroup("partial-sums", "")
    found = merged_means(parts, 40, 1, 0)
    spark.sparkContext.setJobGroup("others", "")
    assert sorted((r["centroid_id"], r["size"]) for r in found) == [(0, 20), (1, 20)]
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("partial-sums")) == 1


def test_settled_canopies_keep_their_centroids(spark):
    rows = [(1, [float(x)]) for x in (0, 1, 5)] + [(2, [100.0 + x]) for x in (1, 2, 9, 12, 30)]
    table = spark.createDataFrame(rows, "canopy_id int, features array<double>")
    canopies = CenterSet((1, 2), ((0.0,), (100.0,)))
    seeds = CenterSet((1, 2, 3, 4), ((3.0,), (100.0,), (110.0,), (200.0,)), (1, 2, 2, 2))
    both = fit(table, Model(canopies, seeds), 1)
    assert both.iterations == 4 and both.filled == {1, 2, 3}
    assert [(r[3], r[4]) for r in both.history if r[1] == 1] == [([2.0], 3)] * 4
    alone = fit(table.where("canopy_id = 2"), Model(canopies, seeds), 1)
    assert [r for r in both.history if r[2] == 2] == alone.history
    nearest = fit(table.drop("canopy_id"), Model(canopies, seeds), 1)
    assert nearest.history == both.history


def test_later_passes_read_only_points_that_can_change_their_centroid(spark, monkeypatch):
    draw = np.random.default_rng(3)
    x = np.vstack([draw.normal(c, 9, size=(1000, 3)) for c in (0, 20, 45, 300, 330)]).round(2)
    rows = [(1 if v[0] < 150 else 2, v.tolist()) for v in x]
    table = spark.createDataFrame(rows, "canopy_id int, features array<double>").repartition(5)
    seeds = CenterSet(tuple(range(1, 6)), tuple((v,) * 3 for v in (-9.0, 0.0, 9.0, 290.0, 300.0)), (1, 1, 1, 2, 2))
    model = Model(CenterSet((1, 2), ((0.0,) * 3, (300.0,) * 3)), seeds)
    read, sums = [], kmeans.merged_sums

    def counted(*args):
        found = sums(*args)
        read.append(sum(total[0] for total in found.values()))
        return found

    monkeypatch.setattr(kmeans, "merged_sums", counted)
    whole = fit(table, model, 3)
    before = list(read)
    read.clear()
    monkeypatch.setattr(kmeans, "LAYER_POINTS", 100)
    layered = fit(table, model, 3)
    assert (layered.history, layered.model, layered.filled) == (whole.history, whole.model, whole.filled)
    assert before[0] == read[0] == len(x) and read[-1] < before[-1] / 2


def test_points_near_the_middle_of_two_centroids_stay_loose():
    idx, lead = nearest_and_lead(np.array([[0.0], [4.0], [5.0], [9.0]]), np.array([[0.0], [10.0]]))
    assert idx.tolist() == [0, 0, 0, 1]
    assert np.allclose(lead, [10, 2, 0, 8]) and (lead <= [10, 2, 0, 8]).all()
