"""Operational jobs over the audit, step and bookmark logs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulo.operators import state
from ambulo.plans.inputs import bronze, table


def current_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    """One current mark per pipeline name."""
    return state.current_marks(table(spark, folder, "watermark_log"))


def watermark_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Bookmark updates that move a mark backwards."""
    return state.mark_regressions(table(spark, folder, "watermark_log"))


def run_audit_status(spark: SparkSession, folder: str) -> DataFrame:
    """One audit row per load with its final status and real bronze row count."""
    return state.run_audit(table(spark, folder, "run_audit_log"), bronze(spark, folder))


def step_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One row per silver or gold step execution."""
    return state.step_metrics(table(spark, folder, "step_log"))


def stale_running_runs(spark: SparkSession, folder: str, as_of: datetime | None = None, hours: int = 24) -> DataFrame:
    """Runs still RUNNING long after they started, and audit counts that disagree with bronze.

    ``as_of`` defaults to the latest event in the audit log, so the report is
    reproducible for a given log.
    """
    events = table(spark, folder, "run_audit_log")
    audit = state.run_audit(events, bronze(spark, folder))
    cutoff = as_of if as_of is not None else events.agg(F.max("event_utc")).first()[0]
    cutoff_col = F.lit(cutoff).cast("timestamp_ntz")
    success = events.filter(F.col("status") == "SUCCESS").groupBy("run_id").agg(
        F.max_by("rows_bronze", "event_utc").alias("logged_rows")
    )
    joined = audit.join(success, "run_id", "left")
    stale = joined.filter(
        (F.col("status") == "RUNNING") & (F.col("started_utc") < cutoff_col - F.make_dt_interval(F.lit(0), F.lit(hours)))
    ).select("run_id", F.lit("stale").alias("issue"), "logged_rows", F.col("rows_bronze").alias("bronze_rows"))
    mismatch = joined.filter(
        F.col("logged_rows").isNotNull() & (F.col("logged_rows") != F.col("rows_bronze"))
    ).select("run_id", F.lit("count_mismatch").alias("issue"), "logged_rows", F.col("rows_bronze").alias("bronze_rows"))
    return stale.unionByName(mismatch)


def step_duration_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Duration and failure statistics of steps per step name and month."""
    steps = state.step_metrics(table(spark, folder, "step_log"))
    secs = F.timestamp_diff("MICROSECOND", F.col("started_utc"), F.col("ended_utc")) / F.lit(1_000_000.0)
    return steps.groupBy("step_name", F.trunc(F.to_date("started_utc"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_if(F.col("status") == "FAILED").alias("failed"),
        F.count_if(F.col("status") == "STARTED").alias("open"),
        F.avg(secs).alias("avg_seconds"),
        F.max(secs).alias("max_seconds"),
    )


# DuckDB statements of what some of these jobs return, over the input tables
# registered as views under their names.
CURRENT_WATERMARKS_SQL = """
SELECT pipeline_name, last_bronze_id, updated_utc FROM (
  SELECT *, row_number() OVER (PARTITION BY pipeline_name ORDER BY updated_utc DESC, last_bronze_id DESC) AS rn
  FROM watermark_log) WHERE rn = 1
"""

WATERMARK_REGRESSIONS_SQL = """
SELECT pipeline_name, updated_utc, previous_mark, last_bronze_id AS new_mark FROM (
  SELECT *, lag(last_bronze_id) OVER (PARTITION BY pipeline_name ORDER BY updated_utc, last_bronze_id) AS previous_mark
  FROM (SELECT DISTINCT pipeline_name, updated_utc, last_bronze_id FROM watermark_log))
WHERE last_bronze_id < previous_mark
"""

STEP_METRICS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY step_log_id ORDER BY event_utc DESC,
         CASE status WHEN 'FAILED' THEN 3 WHEN 'SUCCESS' THEN 2 ELSE 1 END DESC) AS rn
  FROM step_log),
starts AS (
  SELECT step_log_id, coalesce(min(event_utc) FILTER (WHERE status = 'STARTED'), min(event_utc)) AS started_utc
  FROM step_log GROUP BY step_log_id)
SELECT r.step_log_id, r.run_id, r.step_name, s.started_utc,
       CASE WHEN r.status <> 'STARTED' THEN r.event_utc END AS ended_utc, r.status,
       r.rows_in, r.rows_out, r.rows_reject, r.error_message
FROM ranked r JOIN starts s USING (step_log_id) WHERE r.rn = 1
"""

RUN_AUDIT_STATUS_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_utc DESC,
         CASE status WHEN 'FAILED' THEN 3 WHEN 'SUCCESS' THEN 2 ELSE 1 END DESC) AS rn
  FROM run_audit_log),
failed AS (
  SELECT run_id, error_message FROM (
    SELECT run_id, error_message, row_number() OVER (PARTITION BY run_id ORDER BY event_utc DESC) AS rn
    FROM run_audit_log WHERE status = 'FAILED') WHERE rn = 1),
counts AS (SELECT run_id, count(*) AS n FROM ems_raw GROUP BY run_id),
firsts AS (SELECT run_id, min(event_utc) AS started_utc FROM run_audit_log GROUP BY run_id)
SELECT r.run_id, r.file_name, f.started_utc, CASE WHEN r.status <> 'RUNNING' THEN r.event_utc END AS ended_utc,
       r.status, coalesce(c.n, 0) AS rows_bronze, x.error_message
FROM ranked r JOIN firsts f USING (run_id) LEFT JOIN counts c USING (run_id) LEFT JOIN failed x USING (run_id)
WHERE r.rn = 1
"""


def load_volume_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Lines landed per load hour and file, repeated and rejected ones included, to size ingest windows."""
    hour = F.date_trunc("hour", "load_utc").cast("timestamp_ntz").alias("load_hour")
    return bronze(spark, folder).groupBy(hour, "file_name").agg(F.count(F.lit(1)).alias("incidents"))


LOAD_VOLUME_BY_HOUR_SQL = """
SELECT date_trunc('hour', load_utc) AS load_hour, file_name, count(*) AS incidents
FROM ems_raw GROUP BY ALL
"""
