"""Reject statistics and reconciliations between layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def reject_rates(typed: DataFrame) -> DataFrame:
    """Rejected lines and rates by run, file and reason."""
    totals = typed.groupBy("run_id").agg(F.count(F.lit(1)).alias("bronze_rows"))
    rejects = (
        typed.filter(F.col("error_type").isNotNull())
        .groupBy("run_id", "file_name", "error_type")
        .agg(F.count(F.lit(1)).alias("rejects"))
    )
    return rejects.join(totals, "run_id").select(
        "run_id", "file_name", "error_type", "rejects", "bronze_rows",
        (F.col("rejects").cast("double") / F.col("bronze_rows")).alias("reject_rate"),
    )


def run_balance(typed: DataFrame, clean: DataFrame) -> DataFrame:
    """Per run: every bronze line is clean, rejected, or dropped as a known record.

    Lines are matched to silver by id (a left join), so ``balanced`` checks
    the load rather than restating the arithmetic.
    """
    in_silver = clean.select(F.col("silver_id"), F.lit(True).alias("__in"))
    lines = typed.select("silver_id", "run_id", "error_type").join(in_silver, "silver_id", "left")
    per_run = lines.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("__in").isNotNull()).alias("clean_rows"),
        F.count_if(F.col("error_type").isNotNull()).alias("rejected_rows"),
        F.count_if(F.col("error_type").isNull() & F.col("__in").isNull()).alias("duplicate_rows"),
    )
    return per_run.withColumn(
        "balanced", F.col("bronze_rows") == F.col("clean_rows") + F.col("rejected_rows") + F.col("duplicate_rows")
    )


def trace_rejects(rejects: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each reject with the bronze line of the same (run, line) and its raw values."""
    raw = ("incident_dt", "incident_county", "primary_symptom", "provider_type_service_level")
    wanted = bronze.join(rejects.select("run_id", "source_row_num").distinct(), ["run_id", "source_row_num"], "left_semi")
    lines = wanted.groupBy("run_id", "source_row_num").agg(F.min(F.struct("bronze_id", *raw)).alias("b"))
    return rejects.select("reject_id", "run_id", "source_row_num", "error_type").join(
        lines, ["run_id", "source_row_num"], "left"
    ).select("reject_id", "run_id", "source_row_num", "error_type", "b.bronze_id", *[f"b.{c}" for c in raw])


def outstanding(rejects: DataFrame, valid: DataFrame, version: str = "version") -> DataFrame:
    """Rejected records of which no valid line is a version, once per fingerprint with the first line that carried it.

    The versions are as many as the valid lines, which Spark underestimates from
    the size of compressed files; so they are merged, never sent to every task.
    """
    open_lines = rejects.join(valid.select(version).distinct().hint("merge"), version, "left_anti")
    first = F.min(F.struct("bronze_id", "file_name", "source_row_num", "error_type"))
    found = open_lines.groupBy("record_hash").agg(first.alias("f"), F.count(F.lit(1)).alias("lines"))
    return found.select("record_hash", "f.*", "lines")
