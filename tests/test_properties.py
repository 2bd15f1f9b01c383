"""Laws of the canopy and quota stages on generated integer-valued points."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from canopia.operators.canopy import local_canopies, merge_canopies
from canopia.operators.seeding import allocate_centroids

SETTINGS = dict(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def l1(a, b):
    return sum(abs(x - y) for x, y in zip(a, b))


vectors = st.lists(st.lists(st.integers(0, 100), min_size=3, max_size=3), min_size=5, max_size=60)


@settings(**SETTINGS)
@given(vecs=vectors, radius=st.sampled_from([30.0, 80.0, 150.0]), parts=st.integers(1, 5))
def test_canopy_laws(spark, vecs, radius, parts):
    rows = [(i * 7 + 3, [float(v) for v in vec], (i * 7 + 3) % 4) for i, vec in enumerate(vecs)]
    pts = spark.createDataFrame(rows, "point_id long, features array<double>, shard long")
    cands = local_canopies(pts, radius, 3).collect()
    again = local_canopies(pts.repartition(parts), radius, 3).collect()
    assert sorted(tuple(r) for r in cands) == sorted(tuple(r) for r in again)
    assert sum(r["weight"] for r in cands) == len(rows)
    by_shard = {}
    for r in cands:
        by_shard.setdefault(r["shard"], []).append(r["center"])
    for centers in by_shard.values():
        assert all(l1(a, b) >= radius for i, a in enumerate(centers) for b in centers[i + 1:])
    cdf = spark.createDataFrame([tuple(r) for r in cands], "leader_id long, shard long, center array<double>, weight long")
    merged = merge_canopies(cdf, radius, 3, batch=3).collect()
    assert sum(r["weight"] for r in merged) == len(rows)
    centers = [r["center"] for r in merged]
    assert all(l1(a, b) >= radius for i, a in enumerate(centers) for b in centers[i + 1:])
    assert sorted(r["canopy_id"] for r in merged) == list(range(1, len(merged) + 1))


@settings(**SETTINGS)
@given(weights=st.lists(st.integers(1, 10_000), min_size=1, max_size=12), k=st.integers(1, 20))
def test_quota_laws(spark, weights, k):
    can = spark.createDataFrame([(i + 1, w) for i, w in enumerate(weights)], "canopy_id int, weight long")
    rows = allocate_centroids(can, k).collect()
    assert sum(r["quota"] for r in rows) <= k
    assert all(0 <= r["quota"] <= r["raw"] for r in rows)
