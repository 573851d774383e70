"""Reference SQL (DuckDB dialect) stating what some jobs return, kept beside
the jobs as .sql files; tests run it over the same tables and compare."""

from __future__ import annotations

from importlib import resources

# Job name -> file holding its reference SQL.
REFERENCE_FILES = {
    "daily_vitals": "daily_vitals.sql",
    "rollup_hourly": "rollup_hourly.sql",
    "rollup_daily": "rollup_daily.sql",
    "livestock_health_elt": "livestock_health_mart.sql",
    "join_hourly_weather": "hourly_weather_join.sql",
    "latency_stats": "request_latency_stats.sql",
    "table_profile": "telemetry_profile.sql",
    "stage_telemetry": "staged_telemetry.sql",
    "batch_health_analytics": "batch_health_scores.sql",
    "batch_behavior_analytics": "daily_behaviour.sql",
    "batch_weather_impact": "farm_weather_impact.sql",
    "event_counts": "event_totals.sql",
    "herd_summary": "herd_overview.sql",
    "check_rows": "row_expectations.sql",
    "latest_readings": "newest_readings.sql",
    "track_segments": "fix_segments.sql",
    "lineage_reach": "downstream_upstream_reach.sql",
    "score_batch": "linear_scores.sql",
    "stage_entities": "staged_entities.sql",
    "category_features": "reading_bands.sql",
    "weather_stress": "hourly_weather_stress.sql",
    "schema_drift": "column_drift.sql",
    "insert_new_keys": "registry_admissions.sql",
    "quality_threshold_report": "recent_quality_share.sql",
    "stream_window_metrics": "watermarked_windows.sql",
    "calendar_features": "cyclic_calendar.sql",
    "list_entities": "cattle_page.sql",
    "latest_alerts": "open_farm_alerts.sql",
    "catalog_discovery": "dataset_registry.sql",
    "lineage_summary": "catalog_graph_summary.sql",
    "stream_zscore_anomalies": "metric_outliers.sql",
    "stream_inactivity": "idle_runs.sql",
    "stream_rule_anomalies": "rule_violations.sql",
    "lag_features": "reading_windows.sql",
    "locate_in_fences": "fence_positions.sql",
    "assess_vitals": "vital_grades.sql",
    "baseline_anomalies": "activity_baselines.sql",
    "health_regression_trend": "weekly_score_trend.sql",
    "stream_parse": "parsed_messages.sql",
    "movement_summary": "movement_day.sql",
    "patch_entities": "critical_alert_patches.sql",
    "upsert_by_key": "registry_merge.sql",
    "nearest_fence": "nearest_fences.sql",
    "fence_violations": "fence_breaches.sql",
    "hourly_activity": "activity_hours.sql",
    "rollup_15min": "quarter_hour_rollup.sql",
    "stream_count_flush": "ten_reading_flushes.sql",
    "stream_enrich": "enriched_readings.sql",
    "lineage_impact": "change_impact.sql",
    "telemetry_ingest": "device_ingest.sql",
    "sustained_breaches": "breach_periods.sql",
    "violation_confidence": "violation_scores.sql",
    "warehouse_sync": "warehouse_append.sql",
    "alert_cooldown": "cooled_alerts.sql",
    "fence_status": "fence_day_status.sql",
    "scan_date_range": "week_scan.sql",
    "validate_fences": "fence_checks.sql",
    "rolling_features": "rolling_reading_stats.sql",
    "lineage_cycles": "simple_cycles.sql",
    "score_unseen": "reused_scores.sql",
    "animal_status": "animal_positions.sql",
    "quality_scorecard": "telemetry_scorecard.sql",
    "quality_gate": "pipeline_gate.sql",
    "job_run_alerts": "job_alerts.sql",
    "check_table": "table_expectations.sql",
    "batch_processing_run": "batch_run_counts.sql",
    "refresh_rollup": "refreshed_hourly_rollup.sql",
    "apply_retention": "retention_counts.sql",
    "compact_partitions": "compacted_days.sql",
    "export_range": "exported_alerts.sql",
    "stream_alerts": "alert_records.sql",
    "within_fence_buffer": "buffered_fence_hits.sql",
    "fence_geometry": "fence_shapes.sql",
}


def reference_sql(name: str) -> str:
    return resources.files("herdlens.plans").joinpath(REFERENCE_FILES[name]).read_text()


def all_reference_sql() -> dict[str, str]:
    return {name: reference_sql(name) for name in REFERENCE_FILES}
