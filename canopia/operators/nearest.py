"""Vectorised nearest-centre search over Arrow batches.

Assigning points to a small model is the hot loop of every job: each point is
compared with every canopy centre and then with the centroids of its canopy.
Measured on this engine, one ``mapInArrow`` pass with numpy beats both the
unrolled-expression and the array-lambda forms by 3-5x (the generated Java for
hundreds of distance terms is too large for the JIT), so the search runs here.

The stage is narrow: batches stream through in place, nothing is shuffled, and
memory per task is bounded by ``batch rows x centres``, processed in blocks.
Distances are summed coordinate by coordinate from the first, the same order
as a left fold in SQL, so results match the SQL form bit for bit.
"""

from __future__ import annotations

import os
import tempfile
import threading
import zipfile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from canopia.functions.vectors import CenterSet

BLOCK_CELLS = 1 << 21  # rows x centres per distance block
CACHE_CELLS = 1 << 14  # the same where blocks should stay in a core's cache
CACHE_ROWS = 1 << 10  # rows that are summed at once, for the same reason
SENT_ROWS = 10_000  # vectors that a task returns at once
_SHIP_LOCK = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by local Python workers (once per context).

    On a cluster the package is installed on the executors or passed with
    ``--py-files``; only a local session, whose workers start from the
    driver's environment, gets a zip of the package added here.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local") or getattr(sc, "_canopia_shipped", False):
        return
    with _SHIP_LOCK:
        if not getattr(sc, "_canopia_shipped", False):
            _ship(sc)


def _ship(sc) -> None:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    fd, path = tempfile.mkstemp(prefix="canopia-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(path, "w") as z:
        for base, _dirs, files in os.walk(root):
            if "__pycache__" in base:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    z.write(full, os.path.relpath(full, os.path.dirname(root)))
    sc.addPyFile(path)
    sc._canopia_shipped = True


def l1_block(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """L1 distances of rows ``x`` (n, d) to centres ``c`` (m, d), summed from
    the first coordinate on."""
    columns = np.ascontiguousarray(x.T)  # each step runs along one coordinate of all rows
    d = np.abs(columns[0] - c[:, 0:1])
    step = np.empty_like(d)
    for j in range(1, len(columns)):
        np.subtract(columns[j], c[:, j : j + 1], out=step)
        d += np.abs(step, out=step)
    return d.T


def argmin_l1(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and distance of the nearest centre per row; ties to the first."""
    n = x.shape[0]
    idx = np.zeros(n, dtype=np.int64)
    dist = np.zeros(n, dtype=np.float64)
    step = max(256, CACHE_CELLS // max(1, c.shape[0]))
    for s in range(0, n, step):
        d = l1_block(x[s : s + step], c)
        if c.shape[0] > 1:
            idx[s : s + step] = d.argmin(axis=1)
        dist[s : s + step] = d.min(axis=1)
    return idx, dist


def nearest_and_lead(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre per row, ties to the first, and how much farther all others are at least.

    The lead is taken a little shorter, so that rounding never makes it too long.
    """
    idx, lead = np.zeros(len(x), dtype=np.int64), np.full(len(x), np.inf)
    step = max(256, CACHE_CELLS // max(1, len(c)))
    for s in range(0, len(x) if len(c) > 1 else 0, step):
        d = l1_block(x[s : s + step], c)
        rows, near = np.arange(len(d)), d.argmin(axis=1)
        least = d[rows, near]
        d[rows, near] = np.inf
        idx[s : s + step], lead[s : s + step] = near, d.min(axis=1) * (1 - 1e-14 * x.shape[1]) - least
    return idx, lead


def first_below(x: np.ndarray, c: np.ndarray, radius: float) -> np.ndarray:
    """Index of the first centre at distance < radius per row, -1 if none."""
    n = x.shape[0]
    out = np.full(n, -1, dtype=np.int64)
    step = max(1, BLOCK_CELLS // max(1, c.shape[0]))
    for s in range(0, n, step):
        hit = l1_block(x[s : s + step], c) < radius
        anyhit = hit.any(axis=1)
        k = hit.argmax(axis=1)
        out[s : s + step] = np.where(anyhit, k, -1)
    return out


def matrix(features: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of a list<double> column as an (n, dim) matrix plus a mask of the
    rows that hold exactly ``dim`` values (others are zero-filled)."""
    if isinstance(features, pa.ChunkedArray):
        features = features.combine_chunks()
    n = len(features)
    lengths = pc.fill_null(pc.list_value_length(features), -1).to_numpy(zero_copy_only=False)
    ok = lengths == dim
    x = np.zeros((n, dim), dtype=np.float64)
    if ok.all():
        flat = features.flatten().to_numpy(zero_copy_only=False)
        x[:, :] = flat.reshape(n, dim)
    elif ok.any():
        kept = features.filter(pa.array(ok))
        flat = kept.flatten().to_numpy(zero_copy_only=False)
        x[ok] = flat.reshape(int(ok.sum()), dim)
    return x, ok


def _centres(cs: CenterSet) -> tuple[np.ndarray, np.ndarray, np.ndarray | None]:
    ids = np.asarray(cs.ids, dtype=np.int64)
    vec = np.asarray(cs.vectors, dtype=np.float64).reshape(len(cs.ids), -1) if len(cs) else np.zeros((0, 0))
    grp = np.asarray(cs.group, dtype=np.int64) if cs.group is not None else None
    return ids, vec, grp


def _schema_with(df: DataFrame, extra: list[tuple[str, T.DataType]]) -> T.StructType:
    fields = [f for f in df.schema.fields if f.name not in {n for n, _ in extra}]
    return T.StructType(fields + [T.StructField(n, t, True) for n, t in extra])


def with_nearest(
    df: DataFrame,
    canopies: CenterSet | None,
    centroids: CenterSet | None,
    dim: int,
    features: str = "features",
    canopy_col: str = "canopy_id",
    centroid_out: tuple[str, str] = ("centroid_id", "distance"),
    keep_features: bool = True,
) -> DataFrame:
    """Add the canopy-restricted assignment as columns.

    With ``canopies``: ``canopy_id`` and ``canopy_distance``, the nearest canopy
    centre (ties to the lowest id, no radius limit). With ``centroids`` (whose
    ``group`` is the canopy of each centroid): ``centroid_id`` and ``distance``,
    the nearest centroid of the row's canopy, null when that canopy has none.
    Without ``canopies``, the row must already carry ``canopy_col``. A
    ``centroids`` set without groups is searched globally. Rows whose vector
    does not hold ``dim`` values get nulls. With ``keep_features=False`` the
    vector column is not sent back, which saves its transfer when later steps
    only need the assignment.
    """
    ship_package(df.sparkSession)
    can = _centres(canopies) if canopies is not None else None
    cen = _centres(centroids) if centroids is not None else None
    extra: list[tuple[str, T.DataType]] = []
    if can is not None:
        extra += [(canopy_col, T.IntegerType()), ("canopy_distance", T.DoubleType())]
    if cen is not None:
        extra += [(centroid_out[0], T.IntegerType()), (centroid_out[1], T.DoubleType())]
    schema = _schema_with(df, extra)
    if not keep_features:
        schema = T.StructType([f for f in schema.fields if f.name != features])
    names = [f.name for f in schema.fields]

    def run(batches):
        for b in batches:
            n = b.num_rows
            x, ok = matrix(b.column(features), dim)
            cols = {name: b.column(name) for name in b.schema.names}
            if can is not None:
                cid = np.zeros(n, dtype=np.int64)
                cdist = np.zeros(n)
                if len(can[0]) and ok.any():
                    k, dd = argmin_l1(x[ok], can[1])
                    cid[ok] = can[0][k]
                    cdist[ok] = dd
                valid = ok & (len(can[0]) > 0)
                cols[canopy_col] = pa.array(cid.astype(np.int32), mask=~valid)
                cols["canopy_distance"] = pa.array(cdist, mask=~valid)
                group = np.where(valid, cid, -1)
                gvalid = valid
            elif cen is not None and cen[2] is not None:
                g = b.column(canopy_col)
                gvalid = ok & ~pc.is_null(g).to_numpy(zero_copy_only=False)
                group = pc.fill_null(g, -1).to_numpy(zero_copy_only=False).astype(np.int64)
            else:
                group = np.zeros(n, dtype=np.int64)
                gvalid = ok
            if cen is not None:
                ids, vec, grp = cen
                out_id = np.zeros(n, dtype=np.int64)
                out_d = np.zeros(n)
                got = np.zeros(n, dtype=bool)
                if grp is None:
                    sel = gvalid
                    if len(ids) and sel.any():
                        k, dd = argmin_l1(x[sel], vec)
                        out_id[sel] = ids[k]
                        out_d[sel] = dd
                        got[sel] = True
                else:
                    for gid in np.unique(grp):
                        sel = gvalid & (group == gid)
                        if not sel.any():
                            continue
                        members = grp == gid
                        k, dd = argmin_l1(x[sel], vec[members])
                        out_id[sel] = ids[members][k]
                        out_d[sel] = dd
                        got[sel] = True
                cols[centroid_out[0]] = pa.array(out_id.astype(np.int32), mask=~got)
                cols[centroid_out[1]] = pa.array(out_d, mask=~got)
            yield pa.RecordBatch.from_arrays([cols[nm] for nm in names], names=names)

    return df.mapInArrow(run, schema)


def with_first_within(
    df: DataFrame, centres: CenterSet, radius: float, dim: int, features: str, out: str
) -> DataFrame:
    """Add ``out``: id of the first centre (in id order) at L1 distance below
    ``radius``, null when none is in range."""
    ship_package(df.sparkSession)
    ids, vec, _ = _centres(centres)
    schema = _schema_with(df, [(out, T.IntegerType())])
    names = [f.name for f in schema.fields]
    r = float(radius)

    def run(batches):
        for b in batches:
            n = b.num_rows
            x, ok = matrix(b.column(features), dim)
            res = np.full(n, -1, dtype=np.int64)
            if len(ids) and ok.any():
                res[ok] = first_below(x[ok], vec, r)
            hit = res >= 0
            vals = np.where(hit, ids[np.maximum(res, 0)] if len(ids) else 0, 0)
            cols = {name: b.column(name) for name in b.schema.names}
            cols[out] = pa.array(vals.astype(np.int32), mask=~hit)
            yield pa.RecordBatch.from_arrays([cols[nm] for nm in names], names=names)

    return df.mapInArrow(run, schema)


STEP_BITS = 26  # bits of a value that one whole number of its sum holds


def whole_parts(x: np.ndarray, top: int) -> np.ndarray:
    """Values below ``2**top`` as whole numbers of two sizes: all coarse columns, then all fine ones.

    A value becomes a multiple of ``2**(top - 26)`` plus one of ``2**(top - 52)``.
    """

    def scaled(values: np.ndarray, bits: int) -> np.ndarray:
        # a product with a power of two is exact, and much faster than ldexp
        return values * 2.0**bits if abs(bits) < 1000 else np.ldexp(values, bits)

    coarse = np.rint(scaled(x, STEP_BITS - top))
    fine = np.rint(scaled(x - scaled(coarse, top - STEP_BITS), 2 * STEP_BITS - top))
    return np.hstack([coarse, fine])


def slot_sums(parts: np.ndarray, slot: np.ndarray, slots: int) -> np.ndarray:
    """Sums per slot of the rows of :func:`whole_parts`, as an array (slots, 2 * dim).

    Whole numbers add up to the same in any order, so the sums do not depend
    on how rows are spread over batches, tasks or machines.
    """
    out = np.zeros((slots, parts.shape[1]), dtype=np.int64)
    for s in np.flatnonzero(np.bincount(slot, minlength=slots)):
        out[s] = parts[slot == s].sum(axis=0)  # exact below 2**27 rows a batch
    return out


PACKED_POINTS = 16  # points in one packed value: few values to hand over, in Arrow batches of some 40 MB


def _pack(x: np.ndarray, canopy: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Vectors in the order of their canopies, the first one of each packed value, its canopy, and the values."""
    order = np.argsort(canopy, kind="stable")
    x, canopy = x[order], canopy[order]
    place = np.arange(len(x)) - np.searchsorted(canopy, canopy)  # within the points of the canopy
    starts = np.flatnonzero(place % PACKED_POINTS == 0)
    bounds = pa.array(np.append(starts, len(x)) * (8 * x.shape[1]), pa.int32())
    points = pa.Array.from_buffers(pa.binary(), len(starts), [None, bounds.buffers()[1], pa.py_buffer(x)])
    return x, starts, canopy[starts], points


def packed_points(df: DataFrame, dim: int, canopies: CenterSet | None = None, features: str = "features") -> DataFrame:
    """Points for repeated passes: ``(canopy_id, most, points)``.

    ``points`` holds up to ``PACKED_POINTS`` vectors of one canopy as doubles,
    which tasks read without a conversion per value, and ``most`` their largest
    absolute value. With ``canopies`` a point takes the nearest of these,
    otherwise ``df`` has a ``canopy_id``. Points without a canopy or with
    another number of values are left out.
    """
    ship_package(df.sparkSession)
    can = _centres(canopies) if canopies is not None else None

    def run(batches):
        for b in batches:
            x, ok = matrix(b.column(features), dim)
            if can is None:
                canopy = b.column("canopy_id")
                ok &= ~pc.is_null(canopy).to_numpy(zero_copy_only=False)
                canopy = pc.fill_null(canopy, -1).to_numpy(zero_copy_only=False)[ok]
                x = x[ok]
            else:
                x = x[ok]
                canopy = can[0][argmin_l1(x, can[1])[0]]
            if not len(x):
                continue
            x, starts, canopy, points = _pack(x, canopy)
            most = np.maximum.reduceat(np.abs(x).max(axis=1), starts)
            columns = [pa.array(canopy.astype(np.int32)), pa.array(most), points]
            yield pa.RecordBatch.from_arrays(columns, names=["canopy_id", "most", "points"])

    return df.mapInArrow(run, "canopy_id int, most double, points binary")


def unpacked(points: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of packed values, and how many each value holds."""
    points = points.cast(pa.large_binary())
    _, offsets, data = points.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[points.offset : points.offset + len(points) + 1]
    x = np.frombuffer(data, dtype=np.float64, count=(at[-1] - at[0]) // 8, offset=at[0])
    return x.reshape(-1, dim), np.diff(at) // (8 * dim)


def centroid_sums(
    df: DataFrame, centroids: CenterSet, dim: int, top: int, reach: float = 0.0, keep_loose: bool = False
) -> DataFrame:
    """Assign :func:`packed_points` to their in-canopy centroid and return
    per-task partial sums: ``(centroid_id, canopy_id, loose, n, sums)``, the
    latter as in :func:`slot_sums`.

    Each task emits at most two rows per centroid, so the k-means update
    shuffles 2k rows per task instead of every point's vector. Points are loose
    when another centroid is farther than their own by no more than ``reach``.
    With ``keep_loose`` these also come back, in further rows with only
    ``canopy_id`` and ``points``; a task holds its loose points until then.
    """
    ship_package(df.sparkSession)
    ids, vec, grp = _centres(centroids)
    schema = "centroid_id int, canopy_id int, loose boolean, n long, sums array<long>"
    schema = T.StructType.fromDDL(schema + (", points binary" if keep_loose else ""))

    def rows_of(columns: dict[str, pa.Array]) -> pa.RecordBatch:
        n = len(columns["canopy_id"])
        empty = {"centroid_id": pa.int32(), "loose": pa.bool_(), "n": pa.int64(), "sums": pa.list_(pa.int64()), "points": pa.binary()}
        found = [columns[name] if name in columns else pa.nulls(n, empty[name]) for name in schema.names]
        return pa.RecordBatch.from_arrays(found, names=schema.names)

    def run(batches):
        counts = np.zeros(2 * len(ids), dtype=np.int64)  # of each centroid's firm and loose points
        sums = np.zeros((2 * len(ids), 2 * dim), dtype=np.int64)
        kept = []  # sent once all points are read, as large batches that go both ways at once can block each other
        members = {int(g): np.flatnonzero(grp == g) for g in np.unique(grp)} if len(ids) else {}
        for b in batches:
            if not b.num_rows:
                continue
            x, sizes = unpacked(b.column("points"), dim)
            canopy = np.repeat(b.column("canopy_id").to_numpy(), sizes)
            loose = np.zeros(len(x), dtype=bool)
            for lo in range(0, len(x), CACHE_ROWS):
                rows, near = x[lo : lo + CACHE_ROWS], canopy[lo : lo + CACHE_ROWS]
                slot = np.full(len(rows), 2 * len(ids))  # the last slot takes rows without a centroid
                for gid in np.unique(near):
                    idx = members.get(int(gid))
                    if idx is not None:
                        sel = np.flatnonzero(near == gid)
                        own, lead = nearest_and_lead(rows[sel], vec[idx])
                        loose[lo + sel] = ~(lead > reach)
                        slot[sel] = 2 * idx[own] + loose[lo + sel]
                counts += np.bincount(slot, minlength=2 * len(ids) + 1)[:-1]
                sums += slot_sums(whole_parts(rows, top), slot, 2 * len(ids) + 1)[:-1]
            if keep_loose and loose.any():
                kept.append((x[loose], canopy[loose]))
        used = np.flatnonzero(counts)
        if len(used):
            yield rows_of(
                {
                    "centroid_id": pa.array(ids[used // 2].astype(np.int32)),
                    "canopy_id": pa.array(grp[used // 2].astype(np.int32)),
                    "loose": pa.array(used % 2 == 1),
                    "n": pa.array(counts[used]),
                    "sums": pa.FixedSizeListArray.from_arrays(pa.array(sums[used].ravel()), 2 * dim).cast(pa.list_(pa.int64())),
                }
            )
        for x, canopy in kept:
            for lo in range(0, len(x), SENT_ROWS):
                _, _, first, points = _pack(x[lo : lo + SENT_ROWS], canopy[lo : lo + SENT_ROWS])
                yield rows_of({"canopy_id": pa.array(first.astype(np.int32)), "points": points})

    return df.mapInArrow(run, schema)


def multi_model_sums(
    df: DataFrame,
    models: list[tuple[int, CenterSet, CenterSet]],
    dim: int,
    top: int,
    features: str = "features",
    own: str | None = None,
) -> DataFrame:
    """Per-task partial sums for several models in one pass over the points.

    ``models`` holds ``(key, canopies, centroids)``; each point takes its
    nearest canopy of each model, then the nearest centroid of that canopy.
    Rows: ``(model, centroid_id, canopy_id, n, dist, sums)`` with ``dist`` the
    summed distance to the centroid. Fitting many models (for instance one per
    budget k) this way reads the data once per iteration instead of once per
    model. With ``own``, a column of model keys, each row takes part in that
    model alone.
    """
    ship_package(df.sparkSession)
    prepared = []
    for key, can, cen in models:
        cids, cvec, _ = _centres(can)
        ids, vec, grp = _centres(cen)
        members = {int(g): np.flatnonzero(grp == g) for g in np.unique(grp)}
        prepared.append((int(key), cids, cvec, ids, vec, grp, members))
    schema = T.StructType(
        [
            T.StructField("model", T.IntegerType(), False),
            T.StructField("centroid_id", T.IntegerType(), False),
            T.StructField("canopy_id", T.IntegerType(), False),
            T.StructField("n", T.LongType(), False),
            T.StructField("dist", T.DoubleType(), False),
            T.StructField("sums", T.ArrayType(T.LongType(), False), False),
        ]
    )

    def add(acc, every, keys):
        every_part = whole_parts(every, top)
        placed: dict[tuple, np.ndarray] = {}  # models with the same canopies share the search for the nearest
        for key, cids, cvec, ids, vec, grp, members in prepared:
            x, parts = (every, every_part) if keys is None else (every[keys == key], every_part[keys == key])
            if not len(x):
                continue
            same = (cvec.tobytes(), None if keys is None else key)
            if same not in placed:
                placed[same] = argmin_l1(x, cvec)[0]
            canopy = cids[placed[same]]
            slot, near = np.full(len(x), len(ids)), np.zeros(len(x))  # the last slot takes rows without a centroid
            for gid, idx in members.items():
                sel = np.flatnonzero(canopy == gid)
                if len(sel):
                    j, near[sel] = argmin_l1(x[sel], vec[idx])
                    slot[sel] = idx[j]
            counts, dists, sums = acc[key]
            counts += np.bincount(slot, minlength=len(ids) + 1)[:-1]
            dists += np.bincount(slot, weights=near, minlength=len(ids) + 1)[:-1]
            sums += slot_sums(parts, slot, len(ids) + 1)[:-1]

    def run(batches):
        acc = {p[0]: (np.zeros(len(p[3]), dtype=np.int64), np.zeros(len(p[3])), np.zeros((len(p[3]), 2 * dim), dtype=np.int64)) for p in prepared}
        for b in batches:
            every, ok = matrix(b.column(features), dim)
            every = every[ok]
            keys = pc.fill_null(b.column(own), -1).to_numpy(zero_copy_only=False)[ok] if own else None
            for lo in range(0, len(every), CACHE_ROWS):
                rows = slice(lo, lo + CACHE_ROWS)
                add(acc, every[rows], keys[rows] if own else None)
        for key, cids, cvec, ids, vec, grp, members in prepared:
            counts, dists, sums = acc[key]
            used = np.flatnonzero(counts)
            if len(used):
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(used), key, dtype=np.int32)),
                        pa.array(ids[used].astype(np.int32)),
                        pa.array(grp[used].astype(np.int32)),
                        pa.array(counts[used]),
                        pa.array(dists[used]),
                        pa.FixedSizeListArray.from_arrays(pa.array(sums[used].ravel()), 2 * dim).cast(pa.list_(pa.int64())),
                    ],
                    names=["model", "centroid_id", "canopy_id", "n", "dist", "sums"],
                )

    return df.mapInArrow(run, schema)


def all_distances(
    df: DataFrame, centres: CenterSet, dim: int, keep: list[str], features: str = "features", nearest: int | None = None
) -> DataFrame:
    """One row per (row of ``df``, centre): the ``keep`` columns, ``canopy_id``
    (the centre's id) and the L1 ``distance``. The pairs are produced inside
    the task that read the row, so nothing is shuffled.

    With ``nearest``, a pair is left out when its block of rows holds that many
    closer ones for the centre. All pairs at equal distance stay, so any later
    choice of the ``nearest`` rows per centre is exact."""
    ship_package(df.sparkSession)
    ids, vec, _ = _centres(centres)
    in_fields = {f.name: f for f in df.schema.fields}
    schema = T.StructType(
        [in_fields[c] for c in keep]
        + [T.StructField("canopy_id", T.IntegerType(), False), T.StructField("distance", T.DoubleType(), True)]
    )

    def run(batches):
        step = max(1, BLOCK_CELLS // max(1, len(ids)))
        for b in batches:
            x, ok = matrix(b.column(features), dim)
            valid = np.flatnonzero(ok)
            if not len(ids):
                continue
            for lo in range(0, len(valid), step):
                rows = valid[lo : lo + step]
                d = l1_block(x[rows], vec)
                chosen = np.ones(d.shape, dtype=bool)
                if nearest is not None and nearest < len(rows):
                    chosen = d <= np.partition(d, nearest - 1, axis=0)[nearest - 1]
                row, centre = np.nonzero(chosen)
                take = pa.array(rows[row])
                cols = [b.column(c).take(take) for c in keep]
                cols += [pa.array(ids[centre].astype(np.int32)), pa.array(d[row, centre])]
                yield pa.RecordBatch.from_arrays(cols, names=keep + ["canopy_id", "distance"])

    return df.mapInArrow(run, schema)


def centroid_steps(
    df: DataFrame, canopies: CenterSet, history: dict[int, CenterSet], dim: int, features: str = "features"
) -> DataFrame:
    """How rows move through a centroid history, from one pass over them.

    Each row keeps its nearest canopy and takes, per iteration t of
    ``history``, the nearest centroid of that canopy. Each task returns its
    counts: ``(iteration, canopy_id, from_centroid, to_centroid, n, dist)``,
    with the centroids at t - 1 and t (null where there is none) and the summed
    distance to the latter.
    """
    ship_package(df.sparkSession)
    cids, cvec, _ = _centres(canopies)
    steps = {t: _centres(history[t]) for t in sorted(history)}
    schema = "iteration int, canopy_id int, from_centroid int, to_centroid int, n long, dist double"

    def run(batches):
        total: dict[tuple[int, int, int, int], list] = {}
        for b in batches:
            x, ok = matrix(b.column(features), dim)
            x = x[ok]
            if not len(x) or not len(cids):
                continue
            canopy = argmin_l1(x, cvec)[0]
            for c in np.unique(canopy):
                own = x[canopy == c]
                nowhere = np.full(len(own), -1)
                before, last = nowhere, None
                for t, (ids, vec, group) in steps.items():
                    # Slots are positions in the iteration's centroid list; -1 stands for none.
                    members = np.flatnonzero(group == cids[c])
                    slot, dist = nowhere, np.zeros(len(own))
                    if len(members):
                        near, dist = argmin_l1(own, vec[members])
                        slot = members[near]
                    if last != t - 1:
                        before = nowhere
                    codes, which = np.unique((before + 1) * (len(ids) + 1) + slot + 1, return_inverse=True)
                    counts, sums = np.bincount(which), np.bincount(which, weights=dist)
                    for code, n, d in zip(codes.tolist(), counts.tolist(), sums.tolist()):
                        old, new = divmod(code, len(ids) + 1)
                        entry = total.setdefault((t, int(cids[c]), old - 1, new - 1), [0, 0.0])
                        entry[0] += n
                        entry[1] += d
                    before, last = slot, t
        rows = []
        for (t, c, old, new), (n, d) in total.items():
            source = int(steps[t - 1][0][old]) if old >= 0 else None
            rows.append((t, c, source, int(steps[t][0][new]) if new >= 0 else None, n, d))
        if rows:
            types = [pa.int32()] * 4 + [pa.int64(), pa.float64()]
            names = ["iteration", "canopy_id", "from_centroid", "to_centroid", "n", "dist"]
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), types)], names=names)

    return df.mapInArrow(run, schema)
