"""Expressions for sharing the centroid budget and drawing seed coordinates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def raw_quota(weight: Column | str, total: Column | str, k: int | Column) -> Column:
    """round(weight / total * k) with the rounding of single-precision floats.

    The share and the product are each rounded to float32 (Spark's ``/`` and
    ``*`` widen floats to double, so every step is cast back), then rounded
    half up. Float32 matters: 13 of 22 points with k = 11 gives 6, where exact
    arithmetic gives 7.
    """
    w = F.col(weight) if isinstance(weight, str) else weight
    t = F.col(total) if isinstance(total, str) else total
    kk = k if isinstance(k, Column) else F.lit(k)
    share = (w.cast("float") / t.cast("float")).cast("float")
    scaled = (share * kk.cast("float")).cast("float")
    return F.floor(scaled.cast("double") + F.lit(0.5)).cast("int")


def capped_quota(cum: Column | str, raw: Column | str, k: int | Column) -> Column:
    """The part of ``raw`` that fits under budget ``k`` given the running sum
    ``cum`` (which includes ``raw``): least(cum, k) - least(cum - raw, k)."""
    c = F.col(cum) if isinstance(cum, str) else cum
    r = F.col(raw) if isinstance(raw, str) else raw
    kk = k if isinstance(k, Column) else F.lit(k)
    return (F.least(c, kk) - F.least(c - r, kk)).cast("int")


def seed_coordinate(seed: Column | int, canopy_id: Column, slot: Column, i: Column) -> Column:
    """A seed coordinate in 0..100: the first 8 hex digits of
    md5('seed:canopy:slot:i'), read as an unsigned integer, modulo 101.

    Unlike ``rand(seed)``, the value depends only on its four inputs, so seeds
    are the same however the data is partitioned.
    """
    s = seed if isinstance(seed, Column) else F.lit(str(seed))
    text = F.concat_ws(":", s.cast("string"), canopy_id.cast("string"), slot.cast("string"), i.cast("string"))
    digits = F.substring(F.md5(text), 1, 8)
    return (F.conv(digits, 16, 10).cast("bigint") % F.lit(101)).cast("double")
