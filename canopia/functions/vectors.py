"""Column expressions over vectors stored as ``array<double>``.

Distances are Manhattan (L1): the sum of absolute coordinate differences, added
left to right. When the dimension is known the sum is unrolled into plain
arithmetic, which whole-stage codegen compiles; Spark's array lambdas
(``zip_with``, ``aggregate``) are evaluated interpreted and are kept for the
case where the dimension is open. These expressions serve pairwise jobs with
one distance per row (point to centre, centre to centre). Searches for the
nearest of many centres run in the Arrow kernels of
:mod:`canopia.operators.nearest`.

A *centre set* is a small, size-checked model (canopy centres or centroids)
held on the driver and shipped with each task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from canopia.session import collect_bounded

INF = float("inf")

# Largest centre set allowed to reach the driver and be shipped with tasks.
MAX_CENTERS = 4096


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_vector(features: Column | str, dim: int) -> Column:
    """True when the array has exactly ``dim`` elements, all non-null and finite.

    ``abs(x) < inf`` is false for NaN (Spark orders NaN above infinity) and null
    for a null element, so one comparison per element covers every case.
    """
    if isinstance(features, str):
        terms = " AND ".join([f"size(`{features}`) = {dim}"] + [f"abs(get(`{features}`, {i})) < double('inf')" for i in range(dim)])
        return F.expr(f"coalesce({terms}, false)")
    f = _col(features)
    checks = [F.size(f) == F.lit(dim)]
    checks += [F.abs(F.get(f, i)) < F.lit(INF) for i in range(dim)]
    return F.coalesce(reduce(lambda a, b: a & b, checks), F.lit(False))


def l1(a: Column | str, b: Column | str | list[float], dim: int | None = None) -> Column:
    """L1 distance between two vectors, folded left to right.

    ``b`` is either a column or a literal vector. With ``dim`` (or a literal
    ``b``) the sum is unrolled; otherwise a ``zip_with``/``aggregate`` lambda is
    used, which yields null for arrays of different lengths.
    """
    fa = _col(a)
    if isinstance(b, (list, tuple)):
        terms = [F.abs(F.get(fa, i) - F.lit(float(v))) for i, v in enumerate(b)]
        return reduce(lambda x, y: x + y, terms)
    fb = _col(b)
    if dim is not None:
        terms = [F.abs(F.get(fa, i) - F.get(fb, i)) for i in range(dim)]
        return reduce(lambda x, y: x + y, terms)
    return F.aggregate(
        F.zip_with(fa, fb, lambda x, y: F.abs(x - y)), F.lit(0.0), lambda s, x: s + x
    )


def max_abs_diff(a: Column | str, b: Column | str, dim: int) -> Column:
    """Largest absolute coordinate difference of two ``dim``-vectors."""
    fa, fb = _col(a), _col(b)
    return F.greatest(*[F.abs(F.get(fa, i) - F.get(fb, i)) for i in range(dim)])


def first_diff_moved(new: Column | str, old: Column | str, dim: int) -> Column:
    """The legacy movement test: the first coordinate that differs at all, as
    new minus old, has absolute value of at least one."""
    fn, fo = _col(new), _col(old)
    expr = F.lit(False)
    for i in reversed(range(dim)):
        diff = F.get(fn, i) - F.get(fo, i)
        expr = F.when(diff != 0, F.abs(diff) >= 1).otherwise(expr)
    return expr


@dataclass(frozen=True)
class CenterSet:
    """A small model held on the driver: ids, vectors and optional group ids.

    ``group`` is the canopy of each centroid when the set is searched per
    canopy. Centres keep the order of ``ids``; ties in distance go to the
    lowest id.
    """

    ids: tuple[int, ...]
    vectors: tuple[tuple[float, ...], ...]
    group: tuple[int, ...] | None = None

    @classmethod
    def from_df(
        cls,
        df: DataFrame,
        id_col: str,
        vec_col: str,
        group_col: str | None = None,
        limit: int = MAX_CENTERS,
        what: str = "centre set",
    ) -> "CenterSet":
        cols = [id_col, vec_col] + ([group_col] if group_col else [])
        rows = collect_bounded(df.select(*cols), limit, what)
        rows = sorted(rows, key=lambda r: r[0])
        return cls(
            ids=tuple(int(r[0]) for r in rows),
            vectors=tuple(tuple(float(x) for x in r[1]) for r in rows),
            group=tuple(int(r[2]) for r in rows) if group_col else None,
        )

    @classmethod
    def from_rows(cls, rows, group: bool = False) -> "CenterSet":
        rows = sorted(rows, key=lambda r: r[0])
        return cls(
            ids=tuple(int(r[0]) for r in rows),
            vectors=tuple(tuple(float(x) for x in r[1]) for r in rows),
            group=tuple(int(r[2]) for r in rows) if group else None,
        )

    def __len__(self) -> int:
        return len(self.ids)

    def subset(self, group_id: int) -> "CenterSet":
        keep = [i for i, g in enumerate(self.group or ()) if g == group_id]
        return CenterSet(
            tuple(self.ids[i] for i in keep),
            tuple(self.vectors[i] for i in keep),
            tuple(group_id for _ in keep),
        )

    def groups(self) -> list[int]:
        return sorted(set(self.group or ()))


def vector_mean_columns(features: Column | str, dim: int, prefix: str = "_m") -> list[Column]:
    """Per-coordinate ``avg`` aggregates; they run as partial plus final hash
    aggregates, so only one buffer per group and task crosses the shuffle."""
    f = _col(features)
    return [F.avg(F.get(f, i)).alias(f"{prefix}{i}") for i in range(dim)]


def array_of(prefix: str, dim: int) -> Column:
    return F.array(*[F.col(f"{prefix}{i}") for i in range(dim)])
