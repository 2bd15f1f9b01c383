"""Hand-derived cases for each operator, built from small rows in the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from canopia.functions.vectors import CenterSet
from canopia.operators.canopy import local_canopies, merge_canopies
from canopia.operators.kmeans import (
    Model,
    assign,
    assign_canopy,
    fit,
    moved_any,
    moved_first_diff,
    movement,
)
from canopia.operators.nearest import centroid_steps
from canopia.operators.seeding import allocate_centroids, prune_canopies, seed_centroids
from canopia.plans.clustering import canopy_stage, cluster_points
from canopia.sources.vector_text import ingest


def points(spark, values, shards=None, names=None):
    rows = []
    for i, v in enumerate(values):
        vec = [float(x) for x in (v if isinstance(v, (list, tuple)) else [v])]
        rows.append((i, names[i] if names else f"p{i}", vec, shards[i] if shards else 0))
    return spark.createDataFrame(rows, "point_id long, name string, features array<double>, shard long")


def test_end_to_end_with_pruned_outlier(spark):
    names = ["AAA", "BBB", "CCC", "DDD", "EEE", "FFF", "GGG"]
    vals = [[10, 10], [20, 30], [30, 20], [500, 500], [520, 510], [510, 550], [2000, 2000]]
    pts = points(spark, vals, names=names).drop("shard").withColumn("point_id", F.col("point_id") * 4)
    run = cluster_points(pts, k=2, radius=400, dim=2)
    got = {r["name"]: r["cluster"] for r in run.labelled.collect()}
    assert got == {"AAA": 1, "BBB": 1, "CCC": 1, "DDD": 2, "EEE": 2, "FFF": 2, "GGG": 2}
    assert run.fit.model.centroids.vectors == ((20.0, 20.0), (882.5, 890.0))
    weights = sorted((r["leader_id"], r["weight"], r["quota"]) for r in run.stage.canopies.collect())
    assert weights == [(0, 3, 1), (12, 3, 1), (24, 1, 0)]


def test_strict_radius_first_fit_and_nearest(spark):
    pts = points(spark, [0, 400, 399, 200])
    cands = sorted((r["leader_id"], r["weight"]) for r in local_canopies(pts, 400, 1).collect())
    assert cands == [(0, 3), (1, 1)]
    can = CenterSet((1, 2), ((0.0,), (400.0,)))
    got = sorted((r["point_id"], r["canopy_id"]) for r in assign_canopy(pts, can).collect())
    assert got == [(0, 1), (1, 2), (2, 2), (3, 1)]


@pytest.mark.parametrize("batch", [1, 2, 2048])
def test_merging_shards(spark, batch):
    pts = points(spark, [0, 100, 350, 700, 900], shards=[0, 0, 1, 1, 1])
    cands = local_canopies(pts, 400, 1)
    assert sorted((r["leader_id"], r["weight"]) for r in cands.collect()) == [(0, 2), (2, 2), (4, 1)]
    at400 = sorted((r["canopy_id"], r["leader_id"], r["weight"]) for r in merge_canopies(cands, 400, 1, batch).collect())
    assert at400 == [(1, 0, 4), (2, 4, 1)]
    at1000 = sorted((r["leader_id"], r["weight"]) for r in merge_canopies(cands, 1000, 1, batch).collect())
    assert at1000 == [(0, 5)]
    one = points(spark, [0, 100, 350, 700, 900])
    assert sorted((r["leader_id"], r["weight"]) for r in local_canopies(one, 400, 1).collect()) == [(0, 3), (3, 2)]


@pytest.mark.parametrize(
    "weights,k,raw,quota",
    [
        ([60, 40], 5, [3, 2], [3, 2]),
        ([50, 30, 20], 5, [3, 2, 1], [3, 2, 0]),
        ([1, 1, 1], 4, [1, 1, 1], [1, 1, 1]),
        ([1, 1, 2], 2, [1, 1, 1], [1, 1, 0]),
        ([13, 9], 11, [6, 5], [6, 5]),
        ([1, 1, 1, 1, 1], 2, [0, 0, 0, 0, 0], [0, 0, 0, 0, 0]),
    ],
)
def test_quotas_round_in_float32_and_cap_at_k(spark, weights, k, raw, quota):
    can = spark.createDataFrame([(i + 1, w) for i, w in enumerate(weights)], "canopy_id int, weight long")
    rows = sorted(allocate_centroids(can, k).collect(), key=lambda r: r["canopy_id"])
    assert [r["raw"] for r in rows] == raw
    assert [r["quota"] for r in rows] == quota


def test_seed_draw_is_a_fixed_hash(spark):
    can = spark.createDataFrame([(1, 1)], "canopy_id int, quota int")
    row = seed_centroids(can, 4, 42).collect()[0]
    assert row["centroid"] == [44.0, 39.0, 30.0, 46.0]
    assert row["centroid_id"] == 1 and row["slot"] == 1


def test_pruned_canopies_keep_their_ids(spark):
    can = spark.createDataFrame([(1, 50), (3, 30), (7, 20)], "canopy_id int, weight long")
    kept = prune_canopies(allocate_centroids(can, 5)).collect()
    assert sorted(r["canopy_id"] for r in kept) == [1, 3]


def test_no_surviving_canopy_is_an_error(spark):
    pts = points(spark, [0, 1000, 2000, 3000, 4000])
    with pytest.raises(ValueError):
        canopy_stage(pts.select("point_id", "features"), k=2, radius=400, dim=1)


def test_canopy_restriction_changes_the_answer(spark):
    model = Model(CenterSet((1, 2), ((0.0,), (400.0,))), CenterSet((1, 2), ((50.0,), (250.0,)), (1, 2)))
    row = assign(points(spark, [190]), model).collect()[0]
    assert (row["canopy_id"], row["centroid_id"], row["distance"]) == (1, 1, 140.0)


def test_iteration_with_an_empty_cluster(spark):
    pts = points(spark, [1, 2, 9, 12, 30]).withColumn("canopy_id", F.lit(1))
    model = Model(CenterSet((1,), ((0.0,),)), CenterSet((1, 2, 3), ((0.0,), (10.0,), (100.0,)), (1, 1, 1)))
    result = fit(pts, model, dim=1)
    assert result.iterations == 4 and result.converged
    assert result.moved_per_iteration == [2, 2, 2, 0]
    steps = {}
    for it, cid, _, vec, size in result.history:
        steps.setdefault(it, []).append((vec[0], size))
    assert steps[1] == [(1.5, 2), (17.0, 3)]
    assert steps[2] == [(4.0, 3), (21.0, 2)]
    assert steps[3] == [(6.0, 4), (30.0, 1)]


def test_movement_rules():
    old = (0.0, 0.0)
    cases = [((0.0, 0.0), False, False), ((0.99, 0.0), False, True), ((0.5, 90.0), False, True),
             ((0.0, 90.0), True, True), ((-1.0, 0.0), True, True)]
    for new, first_diff, any_ in cases:
        assert moved_first_diff(new, old) is first_diff
        assert moved_any(new, old) is any_


def test_movement_columns_agree_with_the_rules(spark):
    old = spark.createDataFrame([(1, [0.0, 0.0])], "centroid_id int, centroid array<double>")
    cases = [[0.0, 0.0], [0.99, 0.0], [0.5, 90.0], [0.0, 90.0], [-1.0, 0.0]]
    for new in cases:
        df = spark.createDataFrame([(1, new)], "centroid_id int, centroid array<double>")
        row = movement(old, df, 2).collect()[0]
        assert row["moved_first_diff"] == moved_first_diff(tuple(new), (0.0, 0.0))
        assert row["moved_any"] == moved_any(tuple(new), (0.0, 0.0))


def test_equal_centroids_stay_apart(spark):
    pts = points(spark, [[1.2, 0], [1.9, 500]]).withColumn("canopy_id", F.lit(1))
    model = Model(
        CenterSet((1,), ((0.0, 0.0),)),
        CenterSet((1, 2), ((1.2, 0.0), (1.9, 500.0)), (1, 1)),
    )
    result = fit(pts, model, dim=2)
    assert len(result.model.centroids) == 2


def test_text_ingest_rules(spark):
    # Made-up export lines covering each parsing rule.
    lines = [
        ("f", 1, "  A\t1  2.5  "),
        ("f", 2, "D 1e2 -3"),
        ("f", 3, "7 8 9"),
        ("f", 4, ""),
        ("f", 5, "C 1 x"),
        ("f", 6, "B"),
        ("f", 7, "G,1,2"),
        ("f", 8, "E NaN Infinity"),
        ("f", 9, "H +4.2 .5\r"),
        ("f", 10, "I 1e400 2"),
        ("f", 11, "J 1\u00a02 3"),
        ("f", 12, "K 1 2 3"),
        ("f", 2, "D 1e2 -3"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    got = {r["line_no"]: (r["name"], r["features"], r["reason"], r["point_id"]) for r in ingest(df, dim=2).collect()}
    assert got[1][:3] == ("A", [1.0, 2.5], None)
    assert got[2][:3] == ("D", [100.0, -3.0], None)
    assert got[3][:3] == ("7", [8.0, 9.0], None)
    assert got[4][2] == "blank"
    assert got[5][2] == "bad_number"
    assert got[6][2] == "no_numbers"
    assert got[7][2] == "no_numbers"
    assert got[8][2] == "not_finite"
    assert got[9][:3] == ("H", [4.2, 0.5], None)
    assert got[10][2] == "not_finite"
    assert got[11][2] == "bad_number"
    assert got[12][2] == "wrong_length"
    assert sorted(v[3] for v in got.values()) == list(range(12))


def test_text_round_trip(spark, tmp_path):
    from canopia.functions.text import format_line
    from canopia.sources.vector_text import read_text_lines

    # Made-up series values with awkward decimals, negatives and large magnitudes.
    vals = [[0.1, 99.25, -3.0], [1e-5, 123456789.125, 0.3], [37.5, 12.0, 2.0 / 3.0]]
    pts = spark.createDataFrame(
        [(i, f"S{i}", v, i + 1) for i, v in enumerate(vals)], "point_id long, name string, features array<double>, cluster int"
    )
    out = str(tmp_path / "lines")
    pts.select(format_line("name", "features", "cluster").alias("line")).coalesce(1).write.text(out)
    lines = read_text_lines(spark, out)
    rows = sorted(lines.collect(), key=lambda r: r["line_no"])
    assert [r["line_no"] for r in rows] == [1, 2, 3]
    back = {}
    for r in rows:
        name, rest = r["line"].split(" ", 1)
        values, cluster = rest.split("\t")
        back[name] = ([float(x) for x in values.strip("[]").split(", ")], int(cluster))
        assert "e" not in values.lower()
    assert back == {f"S{i}": (v, i + 1) for i, v in enumerate(vals)}


def test_centroid_steps_start_from_null_behind_a_gap(spark):
    points = spark.createDataFrame([([0.0],), ([1.0],), ([9.0],), ([100.0],)], "features array<double>")
    canopies = CenterSet((1, 2), ((0.0,), (100.0,)))
    first = CenterSet((1, 2), ((0.0,), (9.0,)), (1, 1))
    later = CenterSet((2, 3), ((5.0,), (90.0,)), (1, 2))
    rows = centroid_steps(points, canopies, {0: first, 1: later, 3: later}, 1).groupBy(
        "iteration", "canopy_id", "from_centroid", "to_centroid"
    ).agg(F.sum("n"), F.sum("dist")).collect()
    assert {tuple(r) for r in rows} == {
        (0, 1, None, 1, 2, 1.0), (0, 1, None, 2, 1, 0.0), (0, 2, None, None, 1, 0.0),
        (1, 1, 1, 2, 2, 9.0), (1, 1, 2, 2, 1, 4.0), (1, 2, None, 3, 1, 10.0),
        (3, 1, None, 2, 3, 13.0), (3, 2, None, 3, 1, 10.0),
    }


def test_nearest_and_sums_match_plain_loops_at_any_scale():
    from functools import reduce
    from operator import add

    import numpy as np

    from canopia.operators.nearest import argmin_l1, slot_sums, whole_parts

    for top in (-1010, 7, 900):
        points = np.ldexp(np.random.default_rng(1).integers(-(1 << 52), 1 << 52, (600, 3)) / 1.0, top - 52)
        centres = np.vstack([points[:4], points[:1]])  # the last repeats the first, so ties go to the first
        found, distance = argmin_l1(points, centres)
        plain = [[reduce(add, (abs(a - b) for a, b in zip(p, c))) for c in centres.tolist()] for p in points.tolist()]
        assert found.tolist() == [d.index(min(d)) for d in plain] and distance.tolist() == [min(d) for d in plain]
        parts = slot_sums(whole_parts(points, top), found, 5)
        whole = np.ldexp(points, 52 - top).astype(np.int64)
        for slot in range(5):
            want = [sum(column) for column in zip(*whole[found == slot].tolist())] or [0] * 3
            assert [(int(a) << 26) + int(b) for a, b in zip(parts[slot, :3], parts[slot, 3:])] == want


def test_vectors_are_written_as_shortest_plain_decimals(spark):
    from canopia.functions.text import format_vector, shortest_decimal

    values = [12.0, 37.5, -99.25, 0.1 + 0.2, 0.0, -0.0, 1e-4, 1e-5, 5e-324, 123456789.5, 1e14, 1e15, 1.5e22]
    rows = spark.createDataFrame([(values,), (None,), ([],), ([7.0],)], "features array<double>").coalesce(1)
    found = [r[0] for r in rows.select(format_vector("features")).collect()]
    assert found == ["[" + ", ".join(map(shortest_decimal, values)) + "]", None, "[]", "[7.0]"]
