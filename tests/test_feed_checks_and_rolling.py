"""Group medians, the hold-out test of clusters and rolled models against plain recounts."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
from conftest import table_dirs
from pyspark.sql import functions as F

from canopia.operators.medians import group_medians
from canopia.plans import feed_checks, feed_jobs
from canopia.sources.store import latest_version
from canopia.sources.tables import read_table


def test_medians_of_hot_even_and_null_groups(spark):
    draw = np.random.default_rng(4)
    rows = [("hot", float(v)) for v in draw.normal(size=3001)] + [("copies", 2.5)] * 900 + [("pair", -3.0), ("pair", 8.0)]
    rows += [(None, 1.0), (None, 4.0), (None, 9.0), ("pair", None), ("nothing", None)]
    groups = defaultdict(list)
    for key, value in rows:
        if value is not None:
            groups[key].append(value)
    table = spark.createDataFrame(rows, "key string, value double").repartition(7)
    got = {r.key: r.median for r in group_medians(table, ["key"], "value").collect()}
    assert got == {key: statistics.median(values) for key, values in groups.items()}
    assert group_medians(table.limit(0), ["key"], "value").count() == 0


def scaled(closes):
    low, high = min(closes), max(closes)
    return [0.0 if low == high else 100 * (c - low) / (high - low) for c in closes]


def test_clusters_are_tested_on_days_they_were_not_fitted_on(spark, data_root, tmp_path):
    folder = table_dirs(data_root)[0]
    got = {r.cluster: r for r in feed_checks.cluster_holdout_test(spark, folder).collect()}
    version = latest_version(spark, feed_checks.job_dir(spark, "cluster_holdout_test/labelled"))
    cluster = {r.name: r.cluster for r in spark.read.parquet(f"{version}/data").collect()}
    closes = defaultdict(dict)
    for r in feed_jobs.daily_close(spark, folder).collect():
        if r.trade_date in feed_checks.trading_days():
            closes[r.symbol][r.trade_date] = r.close
    late = {s: scaled([c[d] for d in sorted(c)][20:]) for s, c in closes.items() if len(c) == 30}
    assert cluster.keys() == late.keys()
    market = np.mean(list(late.values()), axis=0)
    for number in set(cluster.values()):
        own = np.array([late[s] for s in late if cluster[s] == number])
        assert got[number].stocks == len(own)
        assert math.isclose(got[number].test_spread, np.abs(own - own.mean(axis=0)).sum(axis=1).mean(), abs_tol=1e-9)
        assert math.isclose(got[number].market_spread, np.abs(own - market).sum(axis=1).mean(), abs_tol=1e-9)

    ticks = read_table(spark, folder, "price_ticks")
    later = F.to_date("trade_ts") > F.lit(feed_checks.trading_days()[19])
    path = str(tmp_path)
    ticks.withColumn("price", F.when(later, F.col("price") * (1 + F.dayofmonth("trade_ts"))).otherwise(F.col("price"))).write.parquet(f"{path}/price_ticks.parquet")
    again = {r.cluster: r.stocks for r in feed_checks.cluster_holdout_test(spark, path).collect()}
    assert again == {c: r.stocks for c, r in got.items()}


def roll_by_hand(months, centers, centroids):
    """``months``: id and vector per row; ``centroids``: canopy and vector by id."""
    out = {}

    def nearest(x, options):
        return min((float(np.abs(x - v).sum()), i) for i, v in options)

    for rows in months:
        used = {c for c, _ in centroids.values()}
        canopy = {i: nearest(x, [(c, v) for c, v in centers.items() if c in used])[1] for i, x in rows}

        def own(i, x):
            return nearest(x, [(k, v) for k, (c, v) in centroids.items() if c == canopy[i]])

        for _ in range(100):
            members = defaultdict(list)
            for i, x in rows:
                members[own(i, x)[1]].append(x)
            new = {k: (centroids[k][0], np.mean(v, axis=0)) for k, v in members.items()}
            still = all(np.abs(v - centroids[k][1]).max() <= 1e-9 for k, (_, v) in new.items())
            centroids = new
            if still:
                break
        out.update({i: (canopy[i], *own(i, x)[::-1]) for i, x in rows})
    return out
