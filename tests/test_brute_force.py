"""Jobs without plain SQL checked against straightforward Python versions.

The Python versions loop over collected rows exactly as the rules read:
sequential first-fit, float32 quotas, hashed seeds and canopy-restricted
k-means. They serve only as references on the small test tables.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from canopia.plans import canopy_jobs, fit_jobs
from conftest import table_dirs

RADIUS = 1200.0


def l1(a, b):
    s = 0.0
    for x, y in zip(a, b):
        s += abs(x - y)
    return s


def valid_points(spark, folder):
    rows = spark.read.parquet(f"{folder}/stock_vectors.parquet").collect()
    out = []
    for r in rows:
        f = r["features"]
        if f is not None and len(f) == 30 and all(v is not None and math.isfinite(v) for v in f):
            out.append((r["point_id"], r["name"], [float(v) for v in f]))
    return sorted(out)


def first_fit(items, radius):
    leaders = []
    for pid, vec, w in items:
        for lead in leaders:
            if l1(lead[1], vec) < radius:
                lead[2] += w
                break
        else:
            leaders.append([pid, vec, w])
    return leaders


def candidates(pts, radius):
    shards = max(4, math.ceil(len(pts) / 1e6))
    out = []
    for s in range(shards):
        items = [(pid, f, 1) for pid, _, f in pts if pid % shards == s]
        out += [(lead[0], s, lead[1], lead[2]) for lead in first_fit(items, radius)]
    return out


def canopies(pts, radius):
    cands = sorted(candidates(pts, radius))
    merged = first_fit([(c[0], c[2], c[3]) for c in cands], radius)
    return [(i + 1, lead[0], lead[1], lead[2]) for i, lead in enumerate(merged)]


def quotas(weights, k, total):
    out, cum = [], 0
    for w in weights:
        share = np.float32(np.float32(w) / np.float32(total))
        raw = int(math.floor(float(np.float32(share * np.float32(k))) + 0.5))
        cum += raw
        out.append((raw, min(cum, k) - min(cum - raw, k)))
    return out


def seed(canopy, slot, i, s=42):
    return float(int(hashlib.md5(f"{s}:{canopy}:{slot}:{i}".encode()).hexdigest()[:8], 16) % 101)


def nearest(vec, centres):
    best = None
    for cid, c in centres:
        d = l1(vec, c)
        if best is None or d < best[0] or (d == best[0] and cid < best[1]):
            best = (d, cid)
    return best


def kmeans(pts, canopy_centres, seeds, max_iter=100, tol=1e-9):
    canopy_of = {pid: nearest(f, canopy_centres)[1] for pid, _, f in pts}
    cur = dict(seeds)  # centroid_id -> (canopy_id, vec)
    it = 0
    converged = False
    while True:
        it += 1
        groups = {}
        for pid, _, f in pts:
            own = [(cid, v) for cid, (g, v) in cur.items() if g == canopy_of[pid]]
            if own:
                groups.setdefault(nearest(f, own)[1], []).append(f)
        new = {cid: (cur[cid][0], list(np.mean(np.array(fs), axis=0))) for cid, fs in groups.items()}
        moved = sum(
            any(abs(a - b) > tol for a, b in zip(v, cur[cid][1])) for cid, (_, v) in new.items()
        )
        cur = new
        if moved == 0:
            converged = True
            break
        if it >= max_iter:
            break
    return cur, canopy_of, it, converged


@pytest.mark.parametrize("which", [0, 1])
def test_local_and_merged_canopies(spark, data_root, which):
    folder = table_dirs(data_root)[which]
    pts = valid_points(spark, folder)
    want = sorted((c[0], c[1], c[3]) for c in candidates(pts, RADIUS))
    got = sorted((r["leader_id"], r["shard"], r["weight"]) for r in canopy_jobs.local_canopies_job(spark, folder).collect())
    assert got == want
    assert sum(w for *_, w in got) == len(pts)
    want_c = [(c[0], c[1], c[3]) for c in canopies(pts, RADIUS)]
    got_c = sorted((r["canopy_id"], r["leader_id"], r["weight"]) for r in canopy_jobs.merge_canopies_job(spark, folder).collect())
    assert got_c == want_c


def test_weight_membership_gap(spark, data_root):
    folder = table_dirs(data_root)[0]
    pts = valid_points(spark, folder)
    can = canopies(pts, RADIUS)
    members = {}
    for _, _, f in pts:
        cid = nearest(f, [(c[0], c[2]) for c in can])[1]
        members[cid] = members.get(cid, 0) + 1
    want = sorted((c[0], c[1], c[3], members.get(c[0], 0)) for c in can)
    got = sorted((r["canopy_id"], r["leader_id"], r["weight"], r["members"])
                 for r in canopy_jobs.weight_membership_gap(spark, folder).collect())
    assert got == want


@pytest.mark.parametrize("which", [0, 1])
def test_fit_from_stored_seeds(spark, data_root, which):
    folder = table_dirs(data_root)[which]
    pts = valid_points(spark, folder)
    can = [(r["canopy_id"], list(r["center"])) for r in spark.read.parquet(f"{folder}/saved_canopies.parquet").collect()]
    hist = spark.read.parquet(f"{folder}/saved_centroids.parquet").filter("iteration = 0").collect()
    seeds = {r["centroid_id"]: (r["canopy_id"], list(r["centroid"])) for r in hist}
    cur, _, iters, conv = kmeans(pts, can, seeds)
    got = {r["centroid_id"]: r for r in fit_jobs.fit_kmeans(spark, folder).collect()}
    assert set(got) == set(cur)
    for cid, (grp, vec) in cur.items():
        assert got[cid]["canopy_id"] == grp
        assert np.allclose(got[cid]["centroid"], vec, rtol=1e-9, atol=1e-9)
        assert got[cid]["iterations"] == iters and got[cid]["converged"] == conv


@pytest.mark.parametrize("which", [0, 1])
def test_flagship_clustering(spark, data_root, which):
    folder = table_dirs(data_root)[which]
    pts = valid_points(spark, folder)
    can = canopies(pts, RADIUS)
    q = quotas([c[3] for c in can], 5, len(pts))
    surv = [(c, qq[1]) for c, qq in zip(can, q) if qq[1] > 0]
    seeds, nid = {}, 0
    for c, quota in surv:
        for s in range(1, quota + 1):
            nid += 1
            seeds[nid] = (c[0], [seed(c[0], s, i) for i in range(30)])
    cur, canopy_of, _, _ = kmeans(pts, [(c[0], c[2]) for c, _ in surv], seeds)
    final = {}
    for pid, _, f in pts:
        own = [(cid, v) for cid, (g, v) in cur.items() if g == canopy_of[pid]]
        final[pid] = nearest(f, own)[1]
    used = sorted({cid for cid in final.values()}, key=lambda cid: (cur[cid][1], cid))
    number = {cid: i + 1 for i, cid in enumerate(used)}
    want = {pid: number[cid] for pid, cid in final.items()}
    got = {r["point_id"]: r["cluster"] for r in fit_jobs.cluster_vector_table(spark, folder).collect()}
    assert got == want


def test_joint_fits_equal_separate_fits(spark, data_root):
    from pyspark.sql import functions as F

    from canopia.operators.canopy import local_canopies, merge_canopies, with_shard
    from canopia.plans.clustering import fit_and_label, seeded_model
    from canopia.sources.tables import read_points

    folder = table_dirs(data_root)[0]
    points = read_points(spark, folder)
    n = points.count()
    cands = local_canopies(with_shard(points.select("point_id", "features"), n), RADIUS, 30, n)
    table = spark.createDataFrame([tuple(r) for r in merge_canopies(cands, RADIUS, 30).collect()],
                                  merge_canopies(cands, RADIUS, 30).schema)
    joint = {r["k"]: r for r in fit_jobs.choose_k_by_cost(spark, folder).collect()}
    for k in range(1, 11):
        try:
            model = seeded_model(table, k, n, 30).model
        except ValueError:
            assert joint[k]["clusters"] == 0 and joint[k]["cost"] is None
            continue
        labelled, result = fit_and_label(points, model, 30)
        agg = labelled.agg(F.count_distinct("cluster").alias("c"), F.sum("distance").alias("s")).collect()[0]
        assert joint[k]["clusters"] == agg["c"]
        assert joint[k]["iterations"] == result.iterations
        assert joint[k]["converged"] == result.converged
        assert math.isclose(joint[k]["cost"], agg["s"], rel_tol=1e-9)
