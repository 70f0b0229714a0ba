"""Physical plans of the jobs: no Python UDFs in loads or reports, no cartesian
or nested-loop joins, filters reaching the Parquet scan, and windows without
a partition key only over rows known to be few."""

import re

import pytest

from ambulo.plans import audit, bronze, gold, history, quality, reports, silver

JOBS = [
    silver.pending_bronze_rows, silver.clean_text_columns, silver.parse_event_timestamps, silver.classify_reject_reason,
    silver.record_fingerprint, silver.quarantine_new_rejects, silver.known_record_filter, silver.bronze_rows_per_run,
    bronze.parse_delivery_lines, bronze.delivery_contract_violations,
    reports.daily_county_summary, reports.county_month_rollup, reports.rolling_28day_county_volume,
    reports.county_daily_dense_series, reports.top_complaints_per_county, reports.disposition_crosstab,
    reports.provider_level_pivot, reports.response_interval_consistency, reports.milestone_order_anomalies,
    reports.late_arrival_lag, reports.overdose_keyword_matches, reports.monthly_change_by_county,
    reports.provider_response_ranking, reports.approx_response_quantiles, reports.county_incident_bursts,
    quality.column_value_profile, quality.flag_token_census, quality.timestamp_format_census, quality.county_spelling_variants,
    quality.gold_width_overflow, quality.within_file_twins, quality.redelivered_files, quality.approx_distinct_fingerprints,
    quality.stratified_reject_sample, quality.reject_rates, quality.run_reconciliation, quality.trace_to_source,
    audit.current_watermarks, audit.watermark_regressions, audit.run_audit_status, audit.step_metrics, audit.step_duration_stats,
    gold.date_dimension, gold.dimension_duplicate_keys, history.provider_scd2_history, history.provider_version_asof_lookup,
]

# Windows allowed without a partition key: over at most 168 (weekday, hour) cells.
UNPARTITIONED_OK = {"incident_hour_weekday_grid"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, small, job):
    plan = _plan(job(spark, small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for window in re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan):
        assert window.strip() or job.__name__ in UNPARTITIONED_OK


def test_bookmark_range_reaches_scan(spark, small):
    from ambulo.operators.silver import rows_after
    from ambulo.plans.inputs import bronze as bronze_table

    plan = _plan(rows_after(bronze_table(spark, small), 5, 100))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(bronze_id", plan)
    assert re.search(r"PushedFilters: \[[^\]]*LessThanOrEqual\(bronze_id", plan)


def test_projection_is_pruned(spark, small):
    plan = _plan(silver.bronze_rows_per_run(spark, small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "incident_dt" not in schema and "bronze_id" in schema
