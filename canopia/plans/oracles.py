"""Reference SQL of the jobs, collected by job name.

Each statement runs in DuckDB over the input tables registered as views
under their own names, and states what the job of the same name returns.
Jobs whose result is not fixed by plain SQL (sequential first-fit, iterated
fits, approximate sketches, streams) are checked against brute-force
versions in the tests instead.
"""

from canopia.plans import feed_sql as fs
from canopia.plans import model_sql as ms

ORACLES: dict[str, str] = {
    "label_with_saved_model": ms.LABEL_WITH_SAVED_MODEL_SQL,
    "assign_canopy": ms.ASSIGN_CANOPY_SQL,
    "assign_centroid": ms.ASSIGN_CENTROID_SQL,
    "cluster_sizes": ms.CLUSTER_SIZES_SQL,
    "cluster_dispersion": ms.CLUSTER_DISPERSION_SQL,
    "cluster_representatives": ms.CLUSTER_REPRESENTATIVES_SQL,
    "cluster_outliers": ms.CLUSTER_OUTLIERS_SQL,
    "canopy_restriction_effect": ms.CANOPY_RESTRICTION_EFFECT_SQL,
    "cluster_day_profile": ms.CLUSTER_DAY_PROFILE_SQL,
    "name_cluster_spread": ms.NAME_CLUSTER_SPREAD_SQL,
    "centroid_distances": ms.CENTROID_DISTANCES_SQL,
    "center_distances": ms.CENTER_DISTANCES_SQL,
    "nearest_to_leaders": ms.NEAREST_TO_LEADERS_SQL,
    "canopy_center_spacing": ms.CANOPY_CENTER_SPACING_SQL,
    "model_leader_check": ms.MODEL_LEADER_CHECK_SQL,
    "update_centroids": ms.UPDATE_CENTROIDS_SQL,
    "cost_by_iteration": ms.COST_BY_ITERATION_SQL,
    "count_moved": ms.COUNT_MOVED_SQL,
    "centroid_movement": ms.CENTROID_MOVEMENT_SQL,
    "assignment_flows": ms.ASSIGNMENT_FLOWS_SQL,
    "load_saved_model": ms.LOAD_SAVED_MODEL_SQL,
    "canopy_overlap": ms.CANOPY_OVERLAP_SQL,
    "cluster_label_table": ms.MODEL_CTE
    + "\nSELECT point_id, name, features, canopy_id, centroid_id, cluster FROM labelled",
    "merge_assignments": ms.MODEL_CTE + "\nSELECT point_id, canopy_id, centroid_id, cluster FROM labelled",
    "export_assignment_lines": ms.EXPORT_ASSIGNMENT_LINES_SQL,
    "save_model_tables": """
SELECT h.iteration, h.centroid_id, h.canopy_id, h.centroid, h.size, c.leader_id, c.quota
FROM saved_centroids h LEFT JOIN saved_canopies c USING (canopy_id)""",
    "dedupe_ticks": fs.DEDUPE_TICKS_SQL,
    "daily_close": fs.DAILY_CLOSE_SQL,
    "build_series_vectors": fs.BUILD_SERIES_VECTORS_SQL,
    "missing_trading_days": fs.MISSING_TRADING_DAYS_SQL,
    "bad_price_ticks": fs.BAD_PRICE_TICKS_SQL,
    "late_ticks": fs.LATE_TICKS_SQL,
    "symbol_activity": fs.SYMBOL_ACTIVITY_SQL,
    "tick_correction_audit": fs.TICK_CORRECTION_AUDIT_SQL,
    "reject_bad_lines": fs.REJECT_BAD_LINES_SQL,
    "ingest_vector_lines": fs.INGEST_VECTOR_LINES_SQL,
    "ingest_file_report": fs.INGEST_FILE_REPORT_SQL,
    "vector_quality_report": fs.VECTOR_QUALITY_REPORT_SQL,
    "duplicate_vectors": fs.DUPLICATE_VECTORS_SQL,
    "shared_names": fs.SHARED_NAMES_SQL,
    "default_radius": fs.DEFAULT_RADIUS_SQL,
    "allocate_centroids": fs.ALLOCATE_CENTROIDS_SQL,
    "prune_canopies": fs.PRUNE_CANOPIES_SQL,
    "k_sweep": fs.K_SWEEP_SQL,
    "seed_centroids": fs.SEED_CENTROIDS_SQL,
    "stream_label_vectors": ms.STREAM_LABEL_VECTORS_SQL,
    "stream_cluster_counts": ms.STREAM_CLUSTER_COUNTS_SQL,
    "stream_outlier_alerts": ms.STREAM_OUTLIER_ALERTS_SQL,
    "stream_dedupe_ticks": fs.STREAM_DEDUPE_TICKS_SQL,
    "stream_late_tick_counts": fs.STREAM_LATE_TICK_COUNTS_SQL,
    "stream_daily_close": fs.STREAM_DAILY_CLOSE_SQL,
    "stream_ingest_lines": fs.STREAM_INGEST_LINES_SQL,
    "kmeans_step_job": ms.KMEANS_STEP_JOB_SQL,
    "local_canopies": ms.LOCAL_CANOPIES_SQL,
    "merge_canopies": ms.MERGE_CANOPIES_SQL,
    "weight_membership_gap": ms.WEIGHT_MEMBERSHIP_GAP_SQL,
    "canopy_stage_job": ms.CANOPY_STAGE_JOB_SQL,
    "label_lines_with_saved_model": fs.LABEL_LINES_WITH_SAVED_MODEL_SQL,
    "label_tick_series_with_saved_model": fs.LABEL_TICK_SERIES_WITH_SAVED_MODEL_SQL,
    "close_restatements": fs.CLOSE_RESTATEMENTS_SQL,
    "price_spikes": fs.PRICE_SPIKES_SQL,
    "peer_breaks": fs.PEER_BREAKS_SQL,
}
