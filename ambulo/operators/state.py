"""Incremental state and run metrics kept as append-only event tables.

Bookmarks, audit rows and step logs are never updated in place: every change
is a new event row, and the current state is the latest event per key. This
keeps every write an append (safe to replay) and makes the history queryable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tie-break priority when two events share a time: a failure outranks a
# success, which outranks an open (running / started) event.
STATUS_PRIORITY = {"FAILED": 3, "SUCCESS": 2, "RUNNING": 1, "STARTED": 1}


def status_priority(c: str = "status") -> Column:
    expr = F.lit(0)
    for status, rank in STATUS_PRIORITY.items():
        expr = F.when(F.col(c) == F.lit(status), F.lit(rank)).otherwise(expr)
    return expr


def high_water_mark(df: DataFrame, id_col: str = "bronze_id", default: int = 0, name: str = "max_bronze_id") -> DataFrame:
    """One row: the highest id, or ``default`` when the table is empty."""
    return df.agg(F.coalesce(F.max(id_col), F.lit(default).cast("bigint")).alias(name))


def current_marks(log: DataFrame) -> DataFrame:
    """One current mark per pipeline name: the latest update by time, ties to
    the higher mark. A reset to 0 that comes last wins; this is not ``max``."""
    latest = F.max_by(F.struct("last_bronze_id", "updated_utc"), F.struct("updated_utc", "last_bronze_id"))
    return log.groupBy("pipeline_name").agg(latest.alias("m")).select(
        "pipeline_name", F.col("m.last_bronze_id").alias("last_bronze_id"), F.col("m.updated_utc").alias("updated_utc")
    )


def mark_of(log: DataFrame, pipeline: str) -> int:
    """The current mark of one pipeline as a number (0 when it has none)."""
    row = current_marks(log.filter(F.col("pipeline_name") == F.lit(pipeline))).first()
    return int(row["last_bronze_id"]) if row is not None else 0


def upsert_marks(marks: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply bookmark updates to a bookmark log: both are event rows, and the
    result is the current mark per name."""
    return current_marks(marks.unionByName(updates))


def run_audit(events: DataFrame, bronze: DataFrame) -> DataFrame:
    """One audit row per run from its events and the real bronze row count.

    Status and file come from the latest event (ties: FAILED over SUCCESS over
    RUNNING); ended time only once the run is closed; the error from the
    latest FAILED event. Duplicate events change nothing.
    """
    order = F.struct("event_utc", status_priority())
    per_run = events.groupBy("run_id").agg(
        F.min("event_utc").alias("started_utc"),
        F.max_by(F.struct("status", "file_name", "event_utc"), order).alias("last"),
        F.max_by(F.when(F.col("status") == "FAILED", F.col("error_message")), F.when(F.col("status") == "FAILED", order)).alias("error_message"),
    )
    counts = bronze.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows_bronze"))
    return per_run.join(counts, "run_id", "left").select(
        "run_id",
        F.col("last.file_name").alias("file_name"),
        "started_utc",
        F.when(F.col("last.status") != F.lit("RUNNING"), F.col("last.event_utc")).alias("ended_utc"),
        F.col("last.status").alias("status"),
        F.coalesce("rows_bronze", F.lit(0).cast("bigint")).alias("rows_bronze"),
        "error_message",
    )


def step_metrics(events: DataFrame) -> DataFrame:
    """One row per step execution: start, final status, logged figures, error."""
    order = F.struct("event_utc", status_priority())
    last = F.max_by(
        F.struct("status", "event_utc", "rows_in", "rows_out", "rows_reject", "error_message", "run_id", "step_name"), order
    )
    per_step = events.groupBy("step_log_id").agg(
        F.min(F.when(F.col("status") == F.lit("STARTED"), F.col("event_utc"))).alias("started"),
        F.min("event_utc").alias("first_event"),
        last.alias("last"),
    )
    return per_step.select(
        "step_log_id",
        F.col("last.run_id").alias("run_id"),
        F.col("last.step_name").alias("step_name"),
        F.coalesce("started", "first_event").alias("started_utc"),
        F.when(F.col("last.status") != F.lit("STARTED"), F.col("last.event_utc")).alias("ended_utc"),
        F.col("last.status").alias("status"),
        F.col("last.rows_in").alias("rows_in"),
        F.col("last.rows_out").alias("rows_out"),
        F.col("last.rows_reject").alias("rows_reject"),
        F.col("last.error_message").alias("error_message"),
    )


def bronze_runs(bronze: DataFrame) -> DataFrame:
    """Landed rows per load with its file, load time and id range."""
    return bronze.groupBy("run_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("load_utc").alias("load_utc"),
        F.count(F.lit(1)).alias("rows"),
        F.min("bronze_id").alias("min_bronze_id"),
        F.max("bronze_id").alias("max_bronze_id"),
        F.max("source_row_num").alias("max_source_row_num"),
    )


def mark_regressions(log: DataFrame) -> DataFrame:
    """Bookmark updates that move a pipeline's mark backwards (resets included).

    Identical repeated updates are collapsed first; the ``lag`` window is per
    pipeline name over its updates, which are few per name.
    """
    from pyspark.sql.window import Window

    updates = log.select("pipeline_name", "updated_utc", "last_bronze_id").distinct()
    w = Window.partitionBy("pipeline_name").orderBy("updated_utc", "last_bronze_id")
    with_prev = updates.withColumn("previous_mark", F.lag("last_bronze_id").over(w))
    return with_prev.filter(F.col("last_bronze_id") < F.col("previous_mark")).select(
        "pipeline_name", "updated_utc", "previous_mark", F.col("last_bronze_id").alias("new_mark")
    )
