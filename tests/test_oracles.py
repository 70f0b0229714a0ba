"""Jobs compared with DuckDB SQL stating their result, on the medium tables."""

import math
import os

import duckdb
import pytest

from ambulo.plans import audit, gold, quality, reports, silver

CASES = [
    (silver.bronze_rows_per_run, silver.BRONZE_ROWS_PER_RUN_SQL),
    (silver.bronze_high_water_mark, silver.BRONZE_HIGH_WATER_MARK_SQL),
    (silver.clean_text_columns, silver.CLEAN_TEXT_COLUMNS_SQL),
    (silver.parse_minute_values, silver.PARSE_MINUTE_VALUES_SQL),
    (silver.normalize_yes_no_flags, silver.NORMALIZE_YES_NO_FLAGS_SQL),
    (silver.pending_bronze_rows, silver.PENDING_BRONZE_ROWS_SQL),
    (quality.flag_token_census, quality.FLAG_TOKEN_CENSUS_SQL),
    (quality.column_value_profile, quality.COLUMN_VALUE_PROFILE_SQL),
    (audit.load_volume_by_hour, audit.LOAD_VOLUME_BY_HOUR_SQL),
    (audit.current_watermarks, audit.CURRENT_WATERMARKS_SQL),
    (audit.watermark_regressions, audit.WATERMARK_REGRESSIONS_SQL),
    (audit.step_metrics, audit.STEP_METRICS_SQL),
    (audit.run_audit_status, audit.RUN_AUDIT_STATUS_SQL),
    (reports.daily_county_summary, reports.DAILY_COUNTY_SUMMARY_SQL),
    (reports.incident_hour_weekday_grid, reports.INCIDENT_HOUR_WEEKDAY_GRID_SQL),
    (reports.disposition_crosstab, reports.DISPOSITION_CROSSTAB_SQL),
    (reports.late_arrival_lag, reports.LATE_ARRIVAL_LAG_SQL),
    (reports.overdose_keyword_matches, reports.OVERDOSE_KEYWORD_MATCHES_SQL),
    (reports.response_interval_consistency, reports.RESPONSE_INTERVAL_CONSISTENCY_SQL),
    (reports.provider_level_pivot, reports.PROVIDER_LEVEL_PIVOT_SQL),
    (quality.reject_rates, quality.REJECT_RATES_SQL),
    (quality.gold_width_overflow, quality.GOLD_WIDTH_OVERFLOW_SQL),
    (quality.run_reconciliation, quality.RUN_RECONCILIATION_SQL),
    (silver.parse_event_timestamps, silver.PARSE_EVENT_TIMESTAMPS_SQL),
    (silver.classify_reject_reason, silver.CLASSIFY_REJECT_REASON_SQL),
    (silver.quarantine_new_rejects, silver.QUARANTINE_NEW_REJECTS_SQL),
    (reports.county_month_rollup, reports.COUNTY_MONTH_ROLLUP_SQL),
    (reports.rolling_28day_county_volume, reports.ROLLING_28DAY_COUNTY_VOLUME_SQL),
    (reports.county_daily_dense_series, reports.COUNTY_DAILY_DENSE_SERIES_SQL),
    (reports.monthly_change_by_county, reports.MONTHLY_CHANGE_BY_COUNTY_SQL),
    (reports.top_complaints_per_county, reports.TOP_COMPLAINTS_PER_COUNTY_SQL),
    (gold.date_dimension, gold.DATE_DIMENSION_SQL),
    (quality.county_spelling_variants, quality.COUNTY_SPELLING_VARIANTS_SQL),
    (quality.trace_to_source, quality.TRACE_TO_SOURCE_SQL),
    (quality.timestamp_format_census, quality.TIMESTAMP_FORMAT_CENSUS_SQL),
    (gold.county_dimension_merge, gold.COUNTY_DIMENSION_MERGE_SQL),
    (gold.destination_type_dimension, gold.DESTINATION_TYPE_DIMENSION_SQL),
    (gold.complaint_dimension, gold.COMPLAINT_DIMENSION_SQL),
    (gold.symptom_dimension, gold.SYMPTOM_DIMENSION_SQL),
    (gold.provider_dimension_current, gold.PROVIDER_DIMENSION_CURRENT_SQL),
    (gold.disposition_dimension_shared, gold.DISPOSITION_DIMENSION_SHARED_SQL),
    (reports.provider_response_ranking, reports.PROVIDER_RESPONSE_RANKING_SQL),
    (quality.redelivered_files, quality.REDELIVERED_FILES_SQL),
    (reports.monthly_total_revisions, reports.MONTHLY_TOTAL_REVISIONS_SQL),
    (reports.response_time_sla_by_county, reports.RESPONSE_TIME_SLA_BY_COUNTY_SQL),
]

TABLES = ("ems_raw", "ems_landing", "run_audit_log", "step_log", "watermark_log", "county_dim", "provider_dim")


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, data_dir, job, sql, scale):
    folder = os.path.join(data_dir, scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert _rows(got) == _rows(want)
