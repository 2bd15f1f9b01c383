"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import os

import duckdb
import pytest

from canopia.plans import (
    canopy_jobs,
    feed_checks,
    feed_jobs,
    fit_jobs,
    history_reports,
    model_jobs,
    model_reports,
    quality,
    text_jobs,
)
from canopia.plans.oracles import ORACLES
from canopia.streaming import jobs as streams
from conftest import assert_same_rows, table_dirs

JOBS = {
    "label_with_saved_model": model_reports.label_with_saved_model,
    "canopy_overlap": model_reports.canopy_overlap,
    "assign_canopy": model_reports.assign_canopy_job,
    "assign_centroid": model_reports.assign_centroid_job,
    "cluster_sizes": model_reports.cluster_sizes,
    "cluster_dispersion": model_reports.cluster_dispersion,
    "cluster_representatives": model_reports.cluster_representatives,
    "cluster_outliers": model_reports.cluster_outliers,
    "canopy_restriction_effect": model_reports.canopy_restriction_effect,
    "cluster_day_profile": model_reports.cluster_day_profile,
    "name_cluster_spread": model_reports.name_cluster_spread,
    "centroid_distances": model_reports.centroid_distances,
    "center_distances": model_reports.center_distances,
    "nearest_to_leaders": model_reports.nearest_to_leaders,
    "canopy_center_spacing": model_reports.canopy_center_spacing,
    "model_leader_check": model_reports.model_leader_check,
    "update_centroids": model_reports.update_centroids_job,
    "cost_by_iteration": history_reports.cost_by_iteration,
    "count_moved": history_reports.count_moved,
    "centroid_movement": history_reports.centroid_movement,
    "assignment_flows": history_reports.assignment_flows,
    "load_saved_model": model_jobs.load_saved_model,
    "cluster_label_table": model_jobs.cluster_label_table,
    "merge_assignments": model_jobs.merge_assignments,
    "export_assignment_lines": text_jobs.export_assignment_lines,
    "save_model_tables": model_jobs.save_model_tables,
    "dedupe_ticks": feed_jobs.dedupe_ticks,
    "daily_close": feed_jobs.daily_close,
    "build_series_vectors": feed_jobs.build_series_vectors,
    "missing_trading_days": feed_jobs.missing_trading_days,
    "bad_price_ticks": feed_jobs.bad_price_ticks,
    "late_ticks": feed_jobs.late_ticks,
    "symbol_activity": feed_jobs.symbol_activity,
    "tick_correction_audit": feed_jobs.tick_correction_audit,
    "reject_bad_lines": text_jobs.reject_bad_lines,
    "ingest_vector_lines": text_jobs.ingest_vector_lines,
    "ingest_file_report": text_jobs.ingest_file_report,
    "vector_quality_report": quality.vector_quality_report,
    "duplicate_vectors": quality.duplicate_vectors,
    "shared_names": quality.shared_names,
    "default_radius": canopy_jobs.default_radius_job,
    "allocate_centroids": canopy_jobs.allocate_centroids_job,
    "prune_canopies": canopy_jobs.prune_canopies_job,
    "k_sweep": canopy_jobs.k_sweep,
    "seed_centroids": canopy_jobs.seed_centroids_job,
    "stream_label_vectors": streams.stream_label_vectors,
    "stream_cluster_counts": streams.stream_cluster_counts,
    "stream_outlier_alerts": streams.stream_outlier_alerts,
    "stream_dedupe_ticks": streams.stream_dedupe_ticks,
    "stream_late_tick_counts": streams.stream_late_tick_counts,
    "stream_daily_close": streams.stream_daily_close,
    "stream_ingest_lines": streams.stream_ingest_lines,
    "kmeans_step_job": fit_jobs.kmeans_step_job,
    "local_canopies": canopy_jobs.local_canopies_job,
    "merge_canopies": canopy_jobs.merge_canopies_job,
    "weight_membership_gap": canopy_jobs.weight_membership_gap,
    "canopy_stage_job": canopy_jobs.canopy_stage_job,
    "label_lines_with_saved_model": text_jobs.label_lines_with_saved_model,
    "label_tick_series_with_saved_model": feed_jobs.label_tick_series_with_saved_model,
    "close_restatements": feed_checks.close_restatements,
    "price_spikes": feed_checks.price_spikes,
    "peer_breaks": feed_checks.peer_breaks,
}

TABLES = ["stock_vectors", "saved_canopies", "saved_centroids", "price_ticks", "vector_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name):
    for folder in table_dirs(data_root):
        got = JOBS[name](spark, folder)
        cols = got.columns
        con = duck(folder)
        want_rel = con.sql(ORACLES[name])
        want_cols = [c for c in want_rel.columns]
        idx = [want_cols.index(c) for c in cols]
        want = [tuple(r[i] for i in idx) for r in want_rel.fetchall()]
        assert_same_rows(got.collect(), want)
