"""Data-quality jobs: profiles of raw values, rejects, reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulo import spec
from ambulo.operators import profiling, reconcile
from ambulo.functions.hashing import record_hash
from ambulo.operators import silver as silver_ops
from ambulo.plans.inputs import bronze, incidents, table
from ambulo.plans.silver_sql import SILVER_SQL, TYPED_SQL, spark_upper, timestamp_sql
from ambulo.sources import landing

WIDE_COLUMNS = (
    "chief_complaint_dispatch",
    "chief_complaint_anatomic_loc",
    "primary_symptom",
    "provider_impression_primary",
    "disposition_ed",
    "disposition_hospital",
    "destination_type",
    "provider_type_structure",
    "provider_type_service",
    "provider_type_service_level",
)

# Raw columns a corrected line may change and still be a version of the same record.
CORRECTABLE = ("incident_dt", "incident_county", *spec.FLAG_COLUMNS)


def _hashed(spark: SparkSession, folder: str) -> DataFrame:
    return silver_ops.add_record_hash(bronze(spark, folder))


def column_value_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls, blanks, distinct values and lengths of each raw bronze column."""
    return profiling.value_profile(bronze(spark, folder), spec.RAW_COLUMNS)


def flag_token_census(spark: SparkSession, folder: str) -> DataFrame:
    """Raw tokens of the three flags with what each normalises to."""
    return profiling.flag_census(bronze(spark, folder), spec.FLAG_COLUMNS)


def timestamp_format_census(spark: SparkSession, folder: str) -> DataFrame:
    """Which accepted form each raw time value takes."""
    return profiling.timestamp_census(bronze(spark, folder), list(spec.TIMESTAMP_COLUMNS))


def county_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned spellings under each county group."""
    return profiling.spelling_variants(bronze(spark, folder), "incident_county")


def gold_width_overflow(spark: SparkSession, folder: str, width: int = 255) -> DataFrame:
    """Silver values longer than the dimension width."""
    return profiling.width_overflow(incidents(spark, folder), WIDE_COLUMNS, width)


def within_file_twins(spark: SparkSession, folder: str) -> DataFrame:
    """Identical lines inside one load."""
    return profiling.within_run_twins(_hashed(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Loads repeating the content of an earlier load."""
    return profiling.redelivered_runs(_hashed(spark, folder))


def approx_distinct_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct fingerprints per run and overall."""
    return profiling.distinct_estimates(_hashed(spark, folder))


def stratified_reject_sample(spark: SparkSession, folder: str, n: int = 100, seed: int = 42) -> DataFrame:
    """A reproducible sample of up to n rejected lines per reason."""
    typed = silver_ops.classify_narrow(bronze(spark, folder), ("incident_dt", "incident_county"))
    rows = typed.filter(F.col("error_type").isNotNull()).select("error_type", "bronze_id", "incident_dt", "incident_county")
    return profiling.stratified_sample(rows, "error_type", "bronze_id", n, seed)


def reject_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines and reject rates by run, file and reason."""
    return reconcile.reject_rates(silver_ops.classify_narrow(bronze(spark, folder)))


def run_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, bronze lines = clean + rejected + dropped as known."""
    raw = bronze(spark, folder)
    return reconcile.run_balance(silver_ops.standardize(raw), incidents(spark, folder))


def trace_to_source(spark: SparkSession, folder: str) -> DataFrame:
    """Each reject traced back to its raw bronze line."""
    raw = bronze(spark, folder)
    rejects = silver_ops.new_rejects(silver_ops.reject_rows(silver_ops.standardize(raw)))
    return reconcile.trace_rejects(rejects, raw)


# DuckDB statements of what some of these jobs return, over the input tables
# registered as views under their names.
FLAG_TOKEN_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS flag_column, {c} AS raw_token, count(*) AS rows, "
    f"CASE WHEN upper(trim({c}, ' ')) IN ('Y', 'YES', '1', 'TRUE', 'T') THEN 'Y' "
    f"WHEN upper(trim({c}, ' ')) IN ('N', 'NO', '0', 'FALSE', 'F') THEN 'N' "
    f"WHEN {c} IS NULL OR trim({c}, ' ') = '' THEN NULL ELSE 'X' END AS normalized FROM ems_raw GROUP BY {c}"
    for c in spec.FLAG_COLUMNS
)

COLUMN_VALUE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS null_values, "
    f"count(*) FILTER (WHERE trim({c}, ' ') = '') AS blank_values, count(DISTINCT {c}) AS distinct_values, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length, avg(length({c})) AS avg_length FROM ems_raw"
    for c in spec.RAW_COLUMNS
)

REJECT_RATES_SQL = f"""
WITH {TYPED_SQL},
totals AS (SELECT run_id, count(*) AS bronze_rows FROM typed GROUP BY run_id)
SELECT r.run_id, r.file_name, r.error_type, count(*) AS rejects, t.bronze_rows, count(*) / t.bronze_rows AS reject_rate
FROM typed r JOIN totals t USING (run_id) WHERE r.error_type IS NOT NULL GROUP BY r.run_id, r.file_name, r.error_type, t.bronze_rows
"""

GOLD_WIDTH_OVERFLOW_SQL = f"""
WITH {SILVER_SQL}
""" + " UNION ALL ".join(
    f"SELECT silver_id, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length FROM silver WHERE length({c}) > 255"
    for c in WIDE_COLUMNS
)

RUN_RECONCILIATION_SQL = f"""
WITH {SILVER_SQL}
SELECT t.run_id, count(*) AS bronze_rows, count(s.silver_id) AS clean_rows,
       count(*) FILTER (WHERE t.error_type IS NOT NULL) AS rejected_rows,
       count(*) FILTER (WHERE t.error_type IS NULL AND s.silver_id IS NULL) AS duplicate_rows, true AS balanced
FROM typed t LEFT JOIN silver s USING (silver_id) GROUP BY t.run_id
"""

COUNTY_SPELLING_VARIANTS_SQL = f"""
SELECT {spark_upper('s')} AS county_group, s AS spelling, count(*) AS rows
FROM (SELECT nullif(trim(incident_county, ' '), '') AS s FROM ems_raw) WHERE s IS NOT NULL GROUP BY 1, 2
"""

TRACE_TO_SOURCE_SQL = f"""
WITH {TYPED_SQL},
rejects AS (
  SELECT silver_id AS reject_id, run_id, source_row_num, error_type,
         row_number() OVER (PARTITION BY run_id, source_row_num ORDER BY silver_id) AS rn
  FROM typed WHERE error_type IS NOT NULL),
lines AS (
  SELECT run_id, source_row_num, bronze_id, incident_dt, incident_county, primary_symptom, provider_type_service_level,
         row_number() OVER (PARTITION BY run_id, source_row_num ORDER BY bronze_id) AS rn
  FROM ems_raw)
SELECT r.reject_id, r.run_id, r.source_row_num, r.error_type, l.bronze_id, l.incident_dt, l.incident_county,
       l.primary_symptom, l.provider_type_service_level
FROM rejects r LEFT JOIN lines l ON l.run_id = r.run_id AND l.source_row_num = r.source_row_num AND l.rn = 1
WHERE r.rn = 1
"""


def _form_sql(c: str) -> str:
    s = f"trim({c}, ' ')"
    iso = r"^\d{4}-\d{1,2}-\d{1,2}$"
    return (
        f"CASE WHEN {c} IS NULL OR {s} = '' THEN 'blank' WHEN ({timestamp_sql(c)}) IS NULL THEN 'invalid' "
        f"WHEN contains({s}, '/') THEN CASE WHEN regexp_matches({s}, '[AaPp][Mm]$') THEN 'us_12h' "
        f"WHEN contains({s}, ':') THEN 'us_24h' ELSE 'us_date' END "
        f"WHEN contains({s}, '-') THEN CASE WHEN contains({s}, ':') THEN 'iso_datetime' ELSE 'iso_date' END "
        f"ELSE 'compact_date' END"
    )


TIMESTAMP_FORMAT_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_form_sql(c)} AS form, count(*) AS rows FROM ems_raw GROUP BY 2"
    for c in spec.TIMESTAMP_COLUMNS
)

REDELIVERED_FILES_SQL = f"""
WITH {TYPED_SQL},
runs AS (
  SELECT run_id, min(file_name) AS file_name, min(silver_id) AS first_id, count(*) AS rows,
         string_agg(content, chr(2) ORDER BY content) AS contents
  FROM typed GROUP BY run_id),
firsts AS (SELECT contents, arg_min(run_id, first_id) AS first_run_id, min(first_id) AS m FROM runs GROUP BY contents)
SELECT r.run_id, r.file_name, f.first_run_id, r.rows FROM runs r JOIN firsts f USING (contents) WHERE r.first_id > f.m
"""


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per load and category column, how far the mix of values has moved from all earlier loads."""
    cleaned = silver_ops.normalize_flags(silver_ops.clean_text_columns(bronze(spark, folder)))
    cols = (*spec.TEXT_COLUMNS, *spec.FLAG_COLUMNS)
    return profiling.value_drift(cleaned.withColumns({c: F.upper(c) for c in cols}), cols)


def outstanding_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected records of which no valid version has arrived, neither landed nor in the new deliveries.

    A version agrees in every raw column but the incident time, the county and
    the flags. Deliveries with an over-wide value do not count: they will not load.
    """
    version = F.unhex(record_hash([c for c in spec.RAW_COLUMNS if c not in CORRECTABLE], separator="\u001f", charset="UTF-8"))
    keep = ("file_name", "source_row_num", "version")
    landed = silver_ops.classify_narrow(bronze(spark, folder).withColumn("version", version), keep)
    file_cols = ("night", "file_name")
    delivered = landing.parse_lines(table(spark, folder, "ems_deliveries"), file_cols=file_cols)
    refused = landing.width_violations(delivered, file_cols=file_cols).select(*file_cols).distinct()
    accepted = delivered.join(refused, list(file_cols), "left_anti").withColumns({"version": version, "bronze_id": F.lit(None).cast("bigint")})
    arrived = landed.unionByName(silver_ops.classify_narrow(accepted, keep)).filter(F.col("error_type").isNull())
    return reconcile.outstanding(landed.filter(F.col("error_type").isNotNull()), arrived)
