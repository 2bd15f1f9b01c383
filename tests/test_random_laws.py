"""Laws that hold for every run of the jobs that draw random seeds."""

from __future__ import annotations

from pyspark.sql import functions as F

from canopia.plans import fit_jobs
from canopia.sources.tables import read_points
from canopia.sources.vector_text import ingest_lines
from conftest import table_dirs


def test_unseeded_clusters_laws(spark, data_root):
    folder = table_dirs(data_root)[0]
    got = fit_jobs.fit_unseeded_clusters(spark, folder)
    rows = got.collect()
    n = read_points(spark, folder).count()
    assert len(rows) == n and len({r["point_id"] for r in rows}) == n
    clusters = sorted({r["cluster"] for r in rows})
    assert clusters == list(range(1, len(clusters) + 1)) and len(clusters) <= 5
    spans = got.groupBy("cluster").agg(F.count_distinct("canopy_id").alias("c")).filter("c > 1").count()
    assert spans == 0


def test_reference_rules_laws(spark, data_root):
    folder = table_dirs(data_root)[0]
    got = fit_jobs.cluster_with_reference_rules(spark, folder).collect()
    n = ingest_lines(spark, folder).count()
    assert len(got) == n
    clusters = sorted({r["cluster"] for r in got})
    assert clusters == list(range(1, len(clusters) + 1))
    for r in got:
        head, cluster = r["line"].rsplit("\t", 1)
        assert int(cluster) == r["cluster"]
        values = head[head.index("[") + 1 : -1].split(", ")
        assert len(values) == 30 and all("e" not in v.lower() and "." in v for v in values)
