"""Silver jobs over the bronze table and the bookmark log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulo import spec
from ambulo.operators import silver as ops
from ambulo.operators import state
from ambulo.plans.inputs import bronze, table
from ambulo.plans.silver_sql import TYPED_SQL, timestamp_sql
from ambulo.session import stored


def silver_mark(spark: SparkSession, folder: str, pipeline: str = spec.SILVER_PIPELINE) -> int:
    """The silver bookmark: the latest update of ``pipeline``, 0 when none."""
    return state.mark_of(table(spark, folder, "watermark_log"), pipeline)


def highest_bronze_id(df: DataFrame) -> int:
    return int(state.high_water_mark(df).first()[0])


def pending_bronze_rows(spark: SparkSession, folder: str, upper: int | None = None) -> DataFrame:
    """Bronze rows past the silver bookmark, from any run, up to a fixed upper
    bound (by default the highest id present when the job starts)."""
    raw = bronze(spark, folder)
    mark = silver_mark(spark, folder)
    upper = highest_bronze_id(raw) if upper is None else upper
    return ops.rows_after(raw, mark, upper)


def next_bronze_batch(spark: SparkSession, folder: str, n: int = 50_000) -> DataFrame:
    """The next batch after the bookmark: the ``n`` lowest bronze ids above it."""
    return ops.next_batch(bronze(spark, folder), silver_mark(spark, folder), n)


def clean_text_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven descriptive text columns, stripped of outer spaces, blank as NULL."""
    return ops.clean_text_columns(bronze(spark, folder)).select("bronze_id", *spec.TEXT_COLUMNS)


def parse_event_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Incident and milestone times parsed to whole-second timestamps."""
    return ops.parse_timestamps(bronze(spark, folder)).select("bronze_id", *spec.TIMESTAMP_COLUMNS.values())


def parse_minute_values(spark: SparkSession, folder: str) -> DataFrame:
    """The two minute columns as integers; anything but a plain integer is NULL."""
    return ops.parse_ints(bronze(spark, folder)).select("bronze_id", *spec.MINUTE_COLUMNS)


def normalize_yes_no_flags(spark: SparkSession, folder: str) -> DataFrame:
    """The three yes/no flags as Y, N, NULL, or X for an invalid token."""
    return ops.normalize_flags(bronze(spark, folder)).select("bronze_id", *spec.FLAG_COLUMNS)


def classify_reject_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze row with the first validation rule it fails (NULL when valid)."""
    return ops.classify_rejects(bronze(spark, folder))


def record_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Each bronze line's content fingerprint."""
    return ops.add_record_hash(bronze(spark, folder)).select("bronze_id", "record_hash")


def quarantine_new_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Reject-table rows for every rejected line, once per (run, line), into an empty table."""
    typed = ops.standardize(bronze(spark, folder))
    return ops.new_rejects(ops.reject_rows(typed))


def known_record_filter(spark: SparkSession, folder: str, twins: str = "run", batch_size: int = 50_000) -> DataFrame:
    """Valid pending rows that survive the known-fingerprint filter and the twin rule."""
    raw = bronze(spark, folder)
    mark = silver_mark(spark, folder)
    valid = stored(ops.valid_digests(ops.rows_after(raw, mark)), "pending")
    # of the history, only what the pending rows repeat is looked at further
    history = ops.valid_digests(ops.rows_after(raw, 0, mark)).select("record_hash")
    known = history.join(valid.select("record_hash"), "record_hash", "left_semi") if mark > 0 else None
    kept = ops.drop_known_records(valid, known, twins=twins, mark=mark, batch_size=batch_size)
    return kept.select(F.col("silver_id").alias("bronze_id"), "run_id", F.hex("record_hash").alias("record_hash"))


def silver_rows(spark: SparkSession, folder: str, twins: str = "run") -> DataFrame:
    """Silver as a full refresh over every bronze row builds it (no writes)."""
    return ops.silver_full(bronze(spark, folder), twins=twins)


def bronze_high_water_mark(spark: SparkSession, folder: str, default: int = 0) -> DataFrame:
    """The highest bronze id landed, or ``default`` for an empty table."""
    return state.high_water_mark(bronze(spark, folder), default=default)


def bronze_rows_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows per load with its file, load time and id range."""
    return state.bronze_runs(bronze(spark, folder))


# DuckDB statements of what some of these jobs return, over the input tables
# registered as views under their names.
BRONZE_ROWS_PER_RUN_SQL = """
SELECT run_id, min(file_name) AS file_name, min(load_utc) AS load_utc, count(*) AS rows,
       min(bronze_id) AS min_bronze_id, max(bronze_id) AS max_bronze_id, max(source_row_num) AS max_source_row_num
FROM ems_raw GROUP BY run_id
"""

BRONZE_HIGH_WATER_MARK_SQL = "SELECT coalesce(max(bronze_id), 0) AS max_bronze_id FROM ems_raw"

CLEAN_TEXT_COLUMNS_SQL = "SELECT bronze_id, " + ", ".join(
    f"nullif(trim({c}, ' '), '') AS {c}" for c in spec.TEXT_COLUMNS
) + " FROM ems_raw"

PARSE_MINUTE_VALUES_SQL = "SELECT bronze_id, " + ", ".join(
    f"CASE WHEN regexp_full_match(trim({c}, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END AS {c}"
    for c in spec.MINUTE_COLUMNS
) + " FROM ems_raw"


def _flag_sql(c: str) -> str:
    t = f"upper(trim({c}, ' '))"
    return (
        f"CASE WHEN {t} IN ('Y', 'YES', '1', 'TRUE', 'T') THEN 'Y' WHEN {t} IN ('N', 'NO', '0', 'FALSE', 'F') THEN 'N' "
        f"WHEN {c} IS NULL OR trim({c}, ' ') = '' THEN NULL ELSE 'X' END"
    )


NORMALIZE_YES_NO_FLAGS_SQL = "SELECT bronze_id, " + ", ".join(f"{_flag_sql(c)} AS {c}" for c in spec.FLAG_COLUMNS) + " FROM ems_raw"

PENDING_BRONZE_ROWS_SQL = """
WITH mark AS (
  SELECT coalesce(max(last_bronze_id), 0) AS m FROM (
    SELECT last_bronze_id, row_number() OVER (ORDER BY updated_utc DESC, last_bronze_id DESC) AS rn
    FROM watermark_log WHERE pipeline_name = 'SILVER_EMS') WHERE rn = 1)
SELECT ems_raw.* FROM ems_raw, mark WHERE bronze_id > mark.m
"""

PARSE_EVENT_TIMESTAMPS_SQL = "SELECT bronze_id, " + ", ".join(
    f"{timestamp_sql(raw)} AS {typed}" for raw, typed in spec.TIMESTAMP_COLUMNS.items()
) + " FROM ems_raw"

CLASSIFY_REJECT_REASON_SQL = f"WITH {TYPED_SQL} SELECT silver_id AS bronze_id, error_type FROM typed"

QUARANTINE_NEW_REJECTS_SQL = f"""
WITH {TYPED_SQL},
rejected AS (
  SELECT t.silver_id AS reject_id, t.run_id, t.file_name, t.load_utc, t.source_row_num, t.error_type,
         'Row rejected in silver validation. BronzeId=' || CAST(t.silver_id AS VARCHAR) AS error_message,
         b.incident_dt, b.incident_county, b.primary_symptom, b.provider_type_service_level,
         row_number() OVER (PARTITION BY t.run_id, t.source_row_num ORDER BY t.silver_id) AS rn
  FROM typed t JOIN ems_raw b ON b.bronze_id = t.silver_id WHERE t.error_type IS NOT NULL)
SELECT * EXCLUDE (rn) FROM rejected WHERE rn = 1
"""
