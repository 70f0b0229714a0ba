"""Jobs that run the restartable loads against a scratch warehouse.

Each job builds a fresh warehouse under the session's checkpoint folder,
attaches the given input tables read-only (bronze, bookmark log, existing
dimensions), runs the load with its writes, and returns what the load wrote.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulo import spec
from ambulo.operators import facts as fact_ops
from ambulo.operators import silver as silver_ops
from ambulo.plans import loads
from ambulo.plans.inputs import bronze, table
from ambulo.plans.warehouse import Warehouse
from ambulo.session import fresh_dir
from ambulo.sources.landing import join_quoted_lines, read_text_lines

SUMMARY_COLUMNS = (
    "gold_id", "run_id", "load_utc", "incident_date", "incident_county", "total_incidents", "injury_yes", "naloxone_yes",
)

# Texts of the six dimensions, as the nightly report lists them.
NIGHTLY_TEXTS = (
    "county_name", "chief_complaint_dispatch", "chief_complaint_anatomic_loc", "primary_symptom", "provider_impression_primary",
    "provider_type_structure", "provider_type_service", "provider_type_service_level", "disposition_ed", "disposition_hospital", "destination_type",
)


def attach(spark: SparkSession, folder: str, marks: bool = True, dims: bool = True) -> Warehouse:
    """A new warehouse over the input tables in ``folder``."""
    attached = {"bronze": [bronze(spark, folder)]}
    if marks:
        attached["watermark_log"] = [table(spark, folder, "watermark_log")]
    if dims:
        attached["dim_county"] = [table(spark, folder, "county_dim")]
        attached["dim_provider"] = [table(spark, folder, "provider_dim")]
    return Warehouse(spark, fresh_dir(spark, "warehouse"), attached)


def _clean(wh: Warehouse) -> DataFrame:
    """The clean rows of all finished loads; none before the first."""
    clean = loads.finished_silver(wh)
    if clean is None:
        clean = silver_ops.silver_full(wh.read("bronze").limit(0))
    return clean.select(*spec.SILVER_COLUMNS)


def _fact(wh: Warehouse) -> DataFrame:
    return wh.own("fact").select(*spec.FACT_COLUMNS)


def ingest_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Land every delivered file into bronze after the existing rows; returns the landed rows."""
    wh = attach(spark, folder, marks=False, dims=False)
    landed = loads.ingest(wh, table(spark, folder, "ems_landing"))
    return landed.select("bronze_id", "run_id", "file_name", "load_utc", "source_row_num", *spec.RAW_COLUMNS)


def silver_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load bronze rows past the bookmark into silver; returns the clean rows appended."""
    wh = attach(spark, folder, dims=False)
    loads.run_silver(wh, str(uuid.uuid4()))
    return _clean(wh)


def silver_restart_after_crash(spark: SparkSession, folder: str, stop_after: str = "clean") -> DataFrame:
    """A silver load stopped after its data writes and before the bookmark, then rerun."""
    wh = attach(spark, folder, dims=False)
    run_id = str(uuid.uuid4())
    try:
        loads.run_silver(wh, run_id, stop_after=stop_after)
    except loads.Crash:
        pass
    loads.run_silver(wh, run_id)
    return _clean(wh)


def silver_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild silver from every bronze row after resetting the bookmark."""
    wh = attach(spark, folder, dims=False)
    loads.run_silver(wh, str(uuid.uuid4()), full_refresh=True)
    return _clean(wh)


def refreshed_silver(spark: SparkSession, folder: str) -> Warehouse:
    """A new warehouse over the input tables in ``folder`` with all of bronze in silver."""
    wh = attach(spark, folder)
    loads.run_silver(wh, str(uuid.uuid4()), full_refresh=True)
    return wh


def gold_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all of silver into an empty fact against the given dimensions."""
    wh = refreshed_silver(spark, folder)
    loads.run_gold(wh, str(uuid.uuid4()))
    return _fact(wh)


def gold_full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Empty gold (keeping only unknown members) and rebuild it from all of silver."""
    wh = refreshed_silver(spark, folder)
    loads.run_gold(wh, str(uuid.uuid4()), full_refresh=True)
    return _fact(wh)


def gold_restart_after_crash(spark: SparkSession, folder: str, stop_after: str = "dimensions") -> DataFrame:
    """A gold load stopped between its writes and rerun; the fact afterwards."""
    wh = refreshed_silver(spark, folder)
    run_id = str(uuid.uuid4())
    try:
        loads.run_gold(wh, run_id, stop_after=stop_after)
    except loads.Crash:
        pass
    loads.run_gold(wh, run_id)
    return _fact(wh)


def daily_summary_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run daily county summaries of the silver rows each run added."""
    wh = refreshed_silver(spark, folder)
    loads.refresh_summaries(wh)
    return wh.read("daily_summary").select(*SUMMARY_COLUMNS)


def warehouse_run_entry(spark: SparkSession, folder: str, silver_only: bool = False, gold_only: bool = False) -> DataFrame:
    """Ingest the delivered files, then the silver and gold loads; one row per step run."""
    wh = attach(spark, folder)
    results = loads.run_pipeline(wh, table(spark, folder, "ems_landing"), silver_only=silver_only, gold_only=gold_only)
    return loads.step_rows(spark, results)


def nightly_warehouse_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run the warehouse night after night over the new deliveries.

    Each night lands its files, loads silver and publishes gold. Returns one
    row per fact the nights added, described through the final dimensions.
    """
    wh = refreshed_silver(spark, folder)
    loads.run_gold(wh, str(uuid.uuid4()))
    deliveries = table(spark, folder, "ems_deliveries")
    nights = {}
    for (night,) in deliveries.select("night").distinct().orderBy("night").collect():
        run_id = str(uuid.uuid4())
        nights[run_id] = night
        results = loads.run_pipeline(wh, deliveries.filter(F.col("night") == night).drop("night"), run_id=run_id)
        if len(results) < 2 or results[-1].status != "SUCCESS":
            raise RuntimeError(f"night {night} failed: {results[-1].error if results else 'ingest'}")
    fact = wh.own("fact")
    if not nights:
        nights[""] = 0
    night_of = F.create_map(*[F.lit(v) for run_id, night in nights.items() for v in (run_id, int(night))])
    added = fact.withColumn("night", F.try_element_at(night_of, F.col("load").cast("string")).cast("bigint")).filter(F.col("night").isNotNull())
    members = {d.name: wh.read(f"dim_{d.name}") for d in spec.DIMENSIONS}
    described = fact_ops.describe_members(added, members).withColumnRenamed("destination_type_name", "destination_type")
    return described.select(
        "night", "file_name", F.col("source_row_number").cast("bigint").alias("source_row_number"), "record_hash", "incident_date_key",
        *[F.upper(c).alias(c) for c in NIGHTLY_TEXTS],
    )


def land_delivery_folder(spark: SparkSession, folder: str, root: str, quote: str | None = None) -> DataFrame:
    """Land every delivered file below ``root`` after the bronze rows in ``folder``; returns the landed lines.

    ``night`` is the name of the folder a file lies in. With ``quote``, the files
    quote their values, which may then hold line ends.
    """
    wh = attach(spark, folder, marks=False, dims=False)
    lines = read_text_lines(spark, root)
    landed = loads.ingest(wh, join_quoted_lines(lines, quote) if quote else lines, quote=quote)
    night = F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).try_cast("bigint")
    nights = wh.own("run_files").select("run_id", night.alias("night"))
    return landed.join(nights, "run_id").select("bronze_id", "run_id", "night", "file_name", "source_row_num", *spec.RAW_COLUMNS)


def most_repeated_run(rows: DataFrame) -> str | None:
    """The first run of the file that was loaded most often (ties: the lowest file name)."""
    runs = rows.groupBy("file_name", "run_id").agg(F.min("bronze_id").alias("first_id"))
    files = runs.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.min_by("run_id", "first_id").alias("run_id"))
    top = files.orderBy(F.desc("n"), "file_name").first()
    return top["run_id"] if top else None


def withdraw_load(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Take one bad load out of silver and gold; returns the silver rows removed and restored.

    Without a ``run_id``, the first run of the file loaded most often goes.
    """
    wh = refreshed_silver(spark, folder)
    loads.run_gold(wh, str(uuid.uuid4()))
    changes = loads.withdraw_run(wh, run_id or most_repeated_run(wh.read("bronze")))
    loads.run_gold(wh, str(uuid.uuid4()))
    return changes


def publish_run_by_run(wh: Warehouse, amend: Callable[[int], loads.Amend | None] = lambda attempt: None) -> DataFrame:
    """Publish silver load after load, in landing order, each attempt also with what earlier ones could not publish.

    ``amend`` may give the function that corrects an attempt's members and facts
    (see :func:`loads.run_gold`). One row per attempt: its outcome, the problem
    that stopped it, the facts it added and the size of the fact afterwards.
    """
    first_rows = loads.finished_silver(wh).groupBy("run_id").agg(F.min("silver_id").alias("first"))
    runs, waiting, rows, facts = [row["run_id"] for row in first_rows.orderBy("first").collect()], [], [], 0
    for attempt, run_id in enumerate(runs, 1):
        added, problem = 0, None
        waiting.append(run_id)
        try:
            added = loads.run_gold(wh, f"publish-{run_id}", runs=waiting, amend=amend(attempt)).rows_out
            waiting = []
        except loads.BrokenKeys as error:
            problem = error.problem
        facts += added
        rows.append((attempt, run_id, "FAILED" if problem else "SUCCESS", problem, added, facts))
    return wh.spark.createDataFrame(rows, "attempt int, run_id string, status string, problem string, facts_added long, fact_rows long")
