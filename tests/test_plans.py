"""Physical plans: points are assigned without a shuffle or row-at-a-time
Python, scans read only the needed columns, and per-group top lists are
limited before their shuffle."""

from __future__ import annotations

from canopia.plans import model_reports
from canopia.sources.vector_text import ingest
from conftest import table_dirs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_assignment_is_one_narrow_arrow_stage(spark, data_root):
    # A small table read as one task is spread round-robin first; points are
    # never shuffled by key to be assigned.
    folder = table_dirs(data_root)[0]
    p = plan(model_reports.assign_centroid_job(spark, folder))
    assert "hashpartitioning" not in p and "rangepartitioning" not in p
    assert "MapInArrow" in p or "PythonMapInArrow" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, data_root):
    folder = table_dirs(data_root)[0]
    p = plan(model_reports.assign_canopy_job(spark, folder))
    assert "ReadSchema: struct<point_id:bigint,features:array<double>>" in p


def test_top_members_are_limited_before_the_shuffle(spark, data_root):
    folder = table_dirs(data_root)[0]
    df = model_reports.cluster_outliers(spark, folder)
    df.collect()
    p = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p


def test_lines_are_parsed_after_they_are_ranked(spark):
    lines = spark.createDataFrame([("a.txt", 1, "x 1.5 2")], "file string, line_no long, line string")
    parsed = ingest(lines, dim=2)
    assert "regexp_extract_all" in parsed._jdf.queryExecution().toString()
    assert [(r.point_id, r.features) for r in parsed.collect()] == [(0, [1.5, 2.0])]
