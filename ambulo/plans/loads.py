"""Restartable loads: ingest (files -> bronze), silver and gold, and the run entry point.

Each load follows the same discipline: compute, write data partitions named
for the load (overwritten on replay), then append the bookmark / audit /
step events last. A load stopped after any write and run again with the same
inputs ends in the same state as one clean run.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ambulo import spec
from ambulo.operators import silver as silver_ops
from ambulo.operators import integrity, state, summary
from ambulo.operators import facts as fact_ops
from ambulo.plans import gold as gold_plans
from ambulo.plans.files import written_folders
from ambulo.plans.warehouse import Warehouse, events
from ambulo.session import stored
from ambulo.sources import landing
from ambulo.sources.tables import SCHEMAS

WATERMARK = SCHEMAS["watermark_log"]
STEP_LOG = SCHEMAS["step_log"]
AUDIT_LOG = SCHEMAS["run_audit_log"]


class Crash(RuntimeError):
    """Raised by a ``stop_after`` hook to simulate a failure between writes."""


def utc_now() -> datetime:
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    return now.replace(microsecond=(now.microsecond // 1000) * 1000)


def _maybe_stop(stop_after: str | None, step: str) -> None:
    if stop_after == step:
        raise Crash(f"stopped after {step}")


def guid_of(seed: str, col: str) -> F.Column:
    """A lower-case GUID-formatted id derived from ``seed`` and a column: the
    same file in the same ingest always gets the same run id, also on retry."""
    h = F.sha2(F.concat(F.lit(seed), F.lit("/"), F.col(col)), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12))


# ------------------------------------------------------------------ ingest


def ingest(
    wh: Warehouse, lines: DataFrame, ingest_id: str | None = None, load_time: datetime | None = None, quote: str | None = None
) -> DataFrame:
    """Land delivered lines (file_name, line_no, line) into bronze.

    One run per file, or per ``path`` where the lines have one (files in
    different folders may share a name); ``run_files`` keeps each run's path. A
    file with any over-wide value lands nothing and its run is audited FAILED.
    Accepted lines get bronze ids after the current maximum, in (file, line)
    order; where the lines tell when their file ``arrived``, in that order first.
    For a feed that quotes its values, give ``quote`` and the records of
    ``landing.join_quoted_lines``. Returns the landed rows. An ingest that is repeated under its id after it
    has finished lands nothing more.
    """
    if ingest_id and f"event={ingest_id}-end" in written_folders(wh.spark, wh.path("run_audit_log")):
        return wh.spark.read.parquet(f"{wh.path('bronze')}/ingest={ingest_id}")
    ingest_id = ingest_id or uuid.uuid4().hex
    load_time = load_time or utc_now()
    if "path" not in lines.columns:
        lines = lines.withColumn("path", F.col("file_name"))
    arrived = [c for c in ("arrived",) if c in lines.columns]
    parsed = landing.parse_lines(lines, file_cols=("path", "file_name", *arrived), quote=quote)
    current = wh.read("bronze", exclude={"ingest": ingest_id})
    top = state.high_water_mark(current).first()[0] if current is not None else 0
    # one pass finds each file's length and whether it is refused; the lines themselves never move
    files = landing.file_summaries(lines, parsed, ("path", "file_name", *arrived))
    before = Window.orderBy(*arrived, "file_name", "path").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.lit(int(top)) + F.coalesce(F.sum(F.when(F.col("refused"), 0).otherwise(F.col("last_line"))).over(before), F.lit(0))
    wh.append("run_files", files.select(guid_of(ingest_id, "path").alias("run_id"), *files.columns, offset.alias("offset")), value=ingest_id)
    files = wh.spark.read.parquet(f"{wh.path('run_files')}/event={ingest_id}")
    started = files.select(
        "run_id", "file_name", F.lit(load_time).cast("timestamp_ntz").alias("event_utc"), F.lit("RUNNING").alias("status"),
        F.lit(None).cast("bigint").alias("rows_bronze"), F.lit(None).cast("string").alias("error_message"),
    )
    wh.append("run_audit_log", started, value=f"{ingest_id}-start")
    accepted = parsed.join(files.filter(~F.col("refused")).select("path", "run_id", "offset"), "path")
    landed = accepted.select(
        (F.col("offset") + F.col("source_row_num")).alias("bronze_id"), "run_id", "file_name",
        F.lit(load_time).cast("timestamp_ntz").alias("load_utc"), "source_row_num", *spec.RAW_COLUMNS,
    )
    wh.write_partition("bronze", landed, "ingest", ingest_id)
    written = wh.spark.read.schema(landed.schema).parquet(f"{wh.path('bronze')}/ingest={ingest_id}")
    counts = written.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    closed = files.join(counts, "run_id", "left").select(
        "run_id", "file_name", F.lit(utc_now()).cast("timestamp_ntz").alias("event_utc"),
        F.when(F.col("refused"), F.lit("FAILED")).otherwise(F.lit("SUCCESS")).alias("status"),
        F.when(~F.col("refused"), F.coalesce("n", F.lit(0))).cast("bigint").alias("rows_bronze"),
        F.when(F.col("refused"), F.lit("file refused: a value exceeds its column width")).alias("error_message"),
    )
    wh.append("run_audit_log", closed, value=f"{ingest_id}-end")
    return written


# ------------------------------------------------------------------ silver


@dataclass
class StepResult:
    step_name: str
    status: str
    rows_in: int
    rows_out: int
    rows_reject: int
    error: str | None = None


def _log_step(wh: Warehouse, step_id: int, run_id: str, step: str, status: str, counts: tuple | None = None, error: str | None = None) -> None:
    rows_in, rows_out, rows_reject = counts or (None, None, None)
    row = {
        "step_log_id": step_id, "run_id": run_id, "step_name": step, "event_utc": utc_now(), "status": status,
        "rows_in": rows_in, "rows_out": rows_out, "rows_reject": rows_reject, "error_message": error,
    }
    wh.append("step_log", events(wh.spark, [row], STEP_LOG), value=f"{step_id}-{status}")


def _next_step_id(wh: Warehouse) -> int:
    log = wh.read("step_log")
    top = log.agg(F.max("step_log_id")).first()[0] if log is not None else None
    return int(top or 0) + 1


def silver_mark(wh: Warehouse) -> int:
    log = wh.read("watermark_log")
    return state.mark_of(log, spec.SILVER_PIPELINE) if log is not None else 0


def set_mark(wh: Warehouse, mark: int, tag: str) -> None:
    row = {"pipeline_name": spec.SILVER_PIPELINE, "last_bronze_id": mark, "updated_utc": utc_now()}
    wh.append("watermark_log", events(wh.spark, [row], WATERMARK), value=tag)


def _next_range(wh: Warehouse, load: int, mark: int, top: int, load_rows: int) -> tuple[int, int]:
    """The next batch's name and last bronze id, recorded before anything is written.

    A batch that stopped before its bookmark moved left its range behind; the
    rerun takes the same range under the same name, so it overwrites the same
    partitions.
    """
    ranges = wh.own("silver_ranges")
    if ranges is not None:
        left = ranges.filter(F.col("mark") == mark).agg(F.max(F.struct("load", "upper")).alias("range")).first()["range"]
        if left is not None:
            return left["load"], left["upper"]
    upper = top
    if top - mark > load_rows:
        first = silver_ops.rows_after(wh.read("bronze"), mark, top).agg(F.min("bronze_id")).first()[0]
        upper = min(top, (first or top) + load_rows - 1)
    row = wh.spark.range(1).select(*[F.lit(v).cast("bigint").alias(n) for n, v in (("load", load), ("mark", mark), ("upper", upper))])
    wh.append("silver_ranges", row, value=load)
    return load, upper


ATTACHED = "attached"


def _known_records(wh: Warehouse, load: int, hashes: DataFrame, by_run: bool) -> DataFrame | None:
    """Which of the records in ``hashes`` (as bytes) silver holds apart from one load's own, with the run they entered from if ``by_run``.

    They are looked up in the index that the loads keep. Bronze history that was
    published before this warehouse began enters it once, with its first load.
    """
    index, logs = wh.records("silver_records"), wh.attached.get("watermark_log", [])
    if logs and wh.generation("silver") == "0" and wh.own("attached_records") is None:
        before = state.mark_of(logs[0], spec.SILVER_PIPELINE)
        if before:
            index.append(silver_ops.valid_fingerprints(silver_ops.rows_after(wh.read("bronze"), 0, before)), ATTACHED, "silver_id")
        wh.append("attached_records", wh.spark.range(1).select(F.lit(before).cast("bigint").alias("mark")), value=0)
    found = index.find(hashes.select(F.hex("record_hash").alias("record_hash")))
    if found is None:
        return None
    entered_from = F.when(F.col("load") != ATTACHED, F.col("run_id")) if by_run else F.lit(None).cast("string")
    others = wh.without_withdrawn(found.filter(F.col("load") != str(load)))
    return others.select(F.unhex("record_hash").alias("record_hash"), entered_from.alias("run_id")).distinct().checkpoint(eager=True)


def _keep_records(wh: Warehouse, table: str, load: object, row_id: str) -> None:
    """Enter the rows that a load wrote to ``silver_clean`` or ``fact`` into the index of that table's records."""
    written = wh.spark.read.parquet(f"{wh.path(table)}/load={load}")
    wh.records("fact_records" if table == "fact" else "silver_records").append(written, str(load), row_id)


def run_silver(
    wh: Warehouse,
    run_id: str,
    twins: str = "run",
    batch_size: int = 50_000,
    full_refresh: bool = False,
    stop_after: str | None = None,
    upper: int | None = None,
    load_rows: int = 200_000_000,
) -> StepResult:
    """Load bronze rows past the silver bookmark (up to ``upper``) into the clean and reject tables.

    Pending rows load in batches of at most ``load_rows`` ids. Each batch's
    range is fixed and recorded first; its clean rows and rejects go to
    partitions named for it, so a rerun after a crash overwrites them; then it
    is listed as finished, and the bookmark moves last. A stopped load resumes
    at the batch it was in; a stopped refresh leaves the earlier silver in place.
    """
    step_id = _next_step_id(wh)
    _log_step(wh, step_id, run_id, spec.SILVER_STEP, "STARTED")
    try:
        if full_refresh:
            set_mark(wh, 0, f"reset-{step_id}")
            wh.begin_generation("silver", f"r{step_id}-{uuid.uuid4().hex[:8]}")
        mark = 0 if full_refresh else silver_mark(wh)
        bronze = wh.read("bronze")
        if upper is None:
            upper = int(state.high_water_mark(bronze).first()[0]) if bronze is not None else 0
        counts, batch = (0, 0, 0), first_load(step_id)
        while mark < upper:
            load, last = _next_range(wh, batch, mark, upper, load_rows)
            existing_rejects = wh.own("silver_reject", exclude={"load": load})
            # what decides which rows load is found once; then only those rows are typed
            pending = wh.without_withdrawn(silver_ops.spread(silver_ops.rows_after(bronze, mark, last)))
            lines = silver_ops.classify_narrow(pending, ("run_id", "source_row_num")).withColumn("record_hash", F.unhex("record_hash"))
            lines = stored(lines.withColumnRenamed("bronze_id", "silver_id"), "lines")
            typed = lambda chosen: silver_ops.type_rows(silver_ops.rows_with_ids(pending, chosen.select(F.col("silver_id").alias("bronze_id"))))
            rejects = silver_ops.new_rejects(silver_ops.reject_rows(typed(lines.filter(F.col("error_type").isNotNull()))), existing_rejects)
            valid = lines.filter(F.col("error_type").isNull())
            if existing_rejects is not None:
                valid = silver_ops.exclude_rejected(valid, existing_rejects)
            known = _known_records(wh, load, valid.select("record_hash"), by_run=twins == "run")
            clean = silver_ops.project_clean(typed(silver_ops.drop_known_records(valid, known, twins, mark, batch_size)))
            wh.write_partition("silver_reject", rejects, "load", load)
            _maybe_stop(stop_after, "rejects")
            wh.write_partition("silver_clean", clean, "load", load)
            _maybe_stop(stop_after, "clean")
            _keep_records(wh, "silver_clean", load, "silver_id")
            finished = wh.spark.range(1).select(F.lit(load).cast("bigint").alias("load"), F.lit(last).cast("bigint").alias("upper"))
            wh.append("silver_loads", finished, value=load)
            loaded = (lines.count(), _partition_rows(wh, "silver_clean", load), _partition_rows(wh, "silver_reject", load))
            counts = tuple(a + b for a, b in zip(counts, loaded))
            mark, batch = last, batch + 1
            if not full_refresh:
                set_mark(wh, mark, f"silver-{load}")
        if full_refresh:
            wh.commit_generation("silver")
            set_mark(wh, mark, f"refreshed-{step_id}")
        _log_step(wh, step_id, run_id, spec.SILVER_STEP, "SUCCESS", counts)
        return StepResult(spec.SILVER_STEP, "SUCCESS", *counts)
    except Exception as exc:
        wh.pending.pop("silver", None)
        _log_step(wh, step_id, run_id, spec.SILVER_STEP, "FAILED", error=str(exc))
        raise


def _partition_rows(wh: Warehouse, name: str, load: int) -> int:
    """Rows written to one partition (answered from Parquet footers)."""
    return wh.spark.read.parquet(f"{wh.path(name)}/load={load}").count()


def first_load(step_id: int) -> int:
    """Number of a step's first silver load. Numbers rise from step to step and are never used again."""
    return step_id * 1_000_000


def finished_silver(wh: Warehouse, after: int = 0) -> DataFrame | None:
    """Clean rows of the finished loads whose number is above ``after``; None before the first."""
    done, clean, withdrawals = wh.own("silver_loads"), wh.own("silver_clean"), wh.own("withdrawals")
    if done is None or clean is None:
        return None
    finished = done.select("load")
    if withdrawals is not None:
        finished = finished.unionByName(withdrawals.select("load"))
    return clean.filter(F.col("load") > after).join(finished.filter(F.col("load") > after), "load", "left_semi")


def withdraw_run(wh: Warehouse, run_id: str) -> DataFrame:
    """Take one landed load out of silver for good; copies of its records from other loads take their place.

    Returns the silver rows that went (``removed``) and came (``restored``).
    Bronze stays as it is. The restored rows are written first; one row in
    ``withdrawals`` then lists them as finished and hides the run's clean rows,
    rejects, facts and summaries together, so a withdrawal stopped earlier has
    changed nothing. The next gold load publishes the restored rows and recounts
    their runs' summaries. A run that bronze lacks, or that is withdrawn
    already, changes nothing.
    """
    bronze, silver = wh.without_withdrawn(wh.read("bronze")), finished_silver(wh)
    change = lambda rows, what: rows.select("silver_id", "run_id", "record_hash", F.lit(what).alias("change"))
    if silver is None:
        raise ValueError("silver has no finished load to withdraw from")
    removed = silver.filter(F.col("run_id") == F.lit(run_id))
    if bronze.filter(F.col("run_id") == F.lit(run_id)).isEmpty():
        return change(removed, "removed")
    step_id = _next_step_id(wh)
    load = first_load(step_id)
    _log_step(wh, step_id, run_id, "WITHDRAW_LOAD", "STARTED")
    others = silver_ops.spread(bronze.filter((F.col("run_id") != F.lit(run_id)) & (F.col("bronze_id") <= silver_mark(wh))))
    # fingerprints alone decide which copies return; then only those rows are typed
    gone = removed.select(F.unhex("record_hash").alias("record_hash")).distinct()
    copies = stored(silver_ops.valid_digests(others).join(gone, "record_hash", "left_semi"), "copies")
    chosen = silver_ops.drop_known_records(copies, None).select(F.col("silver_id").alias("bronze_id"))
    restored = silver_ops.type_rows(silver_ops.rows_with_ids(others, chosen))
    wh.write_partition("silver_clean", silver_ops.project_clean(restored), "load", load)
    _keep_records(wh, "silver_clean", load, "silver_id")
    wh.append("withdrawals", wh.spark.range(1).select(F.lit(run_id).alias("run_id"), F.lit(load).cast("bigint").alias("load")), value=load)
    _log_step(wh, step_id, run_id, "WITHDRAW_LOAD", "SUCCESS", (removed.count(), _partition_rows(wh, "silver_clean", load), 0))
    return change(removed, "removed").unionByName(change(restored, "restored"))


# ------------------------------------------------------------------ gold


#: Corrects or adds members and facts of a gold load before they are written.
Amend = Callable[[gold_plans.Star], gold_plans.Star]


class BrokenKeys(ValueError):
    """New members repeat a key, or new facts point at no member; ``problem`` is ``duplicate_key`` or ``orphan_key``."""

    def __init__(self, problem: str, found: list[str]):
        super().__init__(f"{problem}: {'; '.join(found)}")
        self.problem = problem


def _new_to_fact(wh: Warehouse, silver: DataFrame, run_id: str) -> DataFrame:
    """Silver rows that the published fact lacks."""
    found, published = wh.records("fact_records").find(silver.select("record_hash")), wh.own("gold_published", exclude={"event": run_id})
    if found is None or published is None:
        return silver
    live = wh.without_withdrawn(found.join(published.select(F.col("event").alias("load")), "load", "left_semi"))
    return fact_ops.new_facts(silver, live.withColumnRenamed("row_id", "encounter_key"))


def _check_keys(wh: Warehouse, old: dict[str, DataFrame], run_id: str) -> None:
    """Refuse what a gold load has written, if new members repeat a key or new facts point at no member."""
    written = lambda name: wh.spark.read.parquet(f"{wh.path(name)}/load={run_id}")
    new, keys = {"date": written("date_dim")} | {d.name: written(f"dim_{d.name}") for d in spec.DIMENSIONS}, gold_plans.unique_keys()
    values = [integrity.unique_values(rows, name, keys[name], added) for members, added in ((old, False), (new, True)) for name, rows in members.items()]
    values = reduce(DataFrame.unionByName, values).checkpoint(eager=True)
    members = values.filter("key_kind = 'primary'").select("dimension", F.col("key_value").cast("int").alias("key_value"))
    repeated, missing = integrity.repeated_values(values), integrity.missing_keys(written("fact"), gold_plans.KEY_ROLES, members)
    place = lambda *columns: F.concat_ws(" ", *[F.col(c).cast("string") for c in columns]).alias("place")
    problems = repeated.select(F.lit("duplicate_key").alias("problem"), place("dimension", "key_kind", "key_value")).unionByName(
        missing.select(F.lit("orphan_key").alias("problem"), place("key_name", "key_value"))
    )
    if found := problems.orderBy("problem", "place").limit(20).collect():
        raise BrokenKeys(found[0]["problem"], [row["place"] for row in found if row["problem"] == found[0]["problem"]])


def run_gold(
    wh: Warehouse,
    run_id: str,
    stop_after: str | None = None,
    full_refresh: bool = False,
    runs: Sequence[str] | None = None,
    amend: Amend | None = None,
) -> StepResult:
    """Publish silver rows not yet in the fact: dates, dimension members, fact, summaries.

    Everything is written to partitions named for ``run_id`` first, which nobody
    reads before the load is published. Then the keys of all seven dimensions
    and the fact's 13 references are checked. If they hold, the runs' summaries
    are recounted and the load is listed as published, with the last silver load
    that it covered; else it fails with :class:`BrokenKeys`, the earlier gold
    stays as it was, and the next load covers the same silver rows again. So
    does whatever stops earlier, under any run id.

    ``runs`` names the landed loads whose rows are published (default: all);
    others wait for a later gold load. ``amend`` may correct or add members and
    facts before they are written.
    """
    spark = wh.spark
    step_id = _next_step_id(wh)
    _log_step(wh, step_id, run_id, spec.GOLD_STEP, "STARTED")
    try:
        if full_refresh:
            wh.begin_generation("gold", f"r{step_id}-{uuid.uuid4().hex[:8]}")
        load = {"load": run_id}
        published = wh.own("gold_published", exclude={"event": run_id})
        before = published.agg(F.max(F.struct("silver_load", "silver"))).first()[0] if published is not None else None
        silver = finished_silver(wh, before["silver_load"] if before else 0)
        if silver is not None and runs is not None:
            silver = silver.filter(F.col("run_id").isin(*runs))
        last = silver.agg(F.max("load")).first()[0] if silver is not None else None
        counts = (0, 0, 0)
        if last is not None:
            landed = silver.drop("load")
            new_rows = _new_to_fact(wh, landed, run_id)
            if new_rows is not landed:  # silver itself is stored already
                new_rows = stored(new_rows, "new-rows")
            given = {d.name: wh.read(f"dim_{d.name}", exclude=load) for d in spec.DIMENSIONS}
            given = {name: members.drop("load") for name, members in given.items() if members is not None}
            star = gold_plans.build_star(spark, new_rows, given, materialized=True)
            dates_before = wh.own("date_dim", exclude=load)
            if dates_before is not None:
                star.dates = star.dates.join(dates_before.select("date_key"), "date_key", "left_anti")
            for d in spec.DIMENSIONS:
                if d.name in given:
                    star.members[d.name] = star.members[d.name].join(given[d.name].select(d.key), d.key, "left_anti")
            if amend:
                star = amend(star)
            wh.write_partition("date_dim", star.dates, "load", run_id)
            _maybe_stop(stop_after, "dates")
            with ThreadPoolExecutor() as pool:  # small tables: together they take as long as one
                list(pool.map(lambda d: wh.write_partition(f"dim_{d.name}", star.members[d.name], "load", run_id), spec.DIMENSIONS))
            _maybe_stop(stop_after, "dimensions")
            wh.write_partition("fact", star.fact, "load", run_id)
            _maybe_stop(stop_after, "fact")
            _check_keys(wh, given if dates_before is None else given | {"date": dates_before.drop("load")}, run_id)
            _keep_records(wh, "fact", run_id, "encounter_key")
            rebuilt = before is not None and before["silver"] != wh.generation("silver")
            refresh_summaries(wh, None if rebuilt else silver.select("run_id").distinct())
            _maybe_stop(stop_after, "summary")
            if runs is not None:  # the same silver loads are covered again, for the runs that wait
                last = before["silver_load"] if before else 0
            event = spark.range(1).select(F.lit(last).cast("bigint").alias("silver_load"), F.lit(wh.generation("silver")).alias("silver"))
            wh.append("gold_published", event, value=run_id)
            counts = (new_rows.count(), spark.read.parquet(f"{wh.path('fact')}/load={run_id}").count(), 0)
        if full_refresh:
            wh.commit_generation("gold")
        _log_step(wh, step_id, run_id, spec.GOLD_STEP, "SUCCESS", counts)
        return StepResult(spec.GOLD_STEP, "SUCCESS", *counts)
    except Exception as exc:
        wh.pending.pop("gold", None)
        _log_step(wh, step_id, run_id, spec.GOLD_STEP, "FAILED", error=str(exc))
        raise


def refresh_summaries(wh: Warehouse, runs: DataFrame | None = None, load_time: datetime | None = None) -> None:
    """Count the daily summaries of the given runs (all, if None) anew from all their silver rows.

    Only those runs' partitions are replaced. With all runs, the summaries of
    those that silver no longer has rows of are cleared.
    """
    clean = finished_silver(wh)
    if clean is None:
        return
    if runs is not None:
        clean = clean.join(runs, "run_id", "left_semi")
    rows = summary.daily_summary(clean, by_run=True).withColumn("load_utc", F.lit(load_time or utc_now()).cast("timestamp_ntz"))
    by_run = rows.withColumn("run", F.col("run_id")).repartition("run")
    by_run.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(wh.path("daily_summary"))
    if runs is None:
        left = {row["run_id"] for row in clean.select("run_id").distinct().collect()}
        for run in {name.split("=", 1)[1] for name in wh.partitions("daily_summary")} - left:
            replace_run(wh, rows.drop("run_id", "load_utc").limit(0), run, load_time)


def replace_run(wh: Warehouse, rows: DataFrame, run_id: str, load_time: datetime | None = None) -> None:
    """Replace one run's daily summary; an empty result clears the run, other runs stay."""
    stamped = rows.withColumns({"run_id": F.lit(run_id), "load_utc": F.lit(load_time or utc_now()).cast("timestamp_ntz")})
    wh.write_partition("daily_summary", stamped, "run", run_id)


# ------------------------------------------------------------------ entry point


def run_pipeline(
    wh: Warehouse,
    lines: DataFrame | str | None = None,
    silver_only: bool = False,
    gold_only: bool = False,
    run_id: str | None = None,
) -> list[StepResult]:
    """Ingest, then silver, then gold (or one layer).

    ``lines`` are delivered lines, or the path of delivered text files. A failed
    step, ingest included, ends the run; its audit status is set at the end.
    """
    if silver_only and gold_only:
        raise ValueError("silver_only and gold_only exclude each other")
    run_id = run_id or str(uuid.uuid4())
    results: list[StepResult] = []
    steps = []
    if lines is not None and not (silver_only or gold_only):
        steps.append((None, lambda: ingest(wh, landing.read_text_lines(wh.spark, lines) if isinstance(lines, str) else lines, ingest_id=run_id.replace("-", ""))))
    if not gold_only:
        steps.append((spec.SILVER_STEP, lambda: run_silver(wh, run_id)))
    if not silver_only:
        steps.append((spec.GOLD_STEP, lambda: run_gold(wh, run_id)))
    status, error = "SUCCESS", None
    for name, step in steps:
        try:
            result = step()
        except Exception as exc:
            status, error = "FAILED", str(exc)
            result = StepResult(name, "FAILED", 0, 0, 0, error)
        if name:
            results.append(result)
        if error:
            break
    row = {"run_id": run_id, "file_name": "", "event_utc": utc_now(), "status": status, "rows_bronze": None, "error_message": error}
    wh.append("run_audit_log", events(wh.spark, [row], AUDIT_LOG), value=f"pipeline-{run_id}")
    return results


def step_rows(spark: SparkSession, results: list[StepResult]) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("step_name", T.StringType()),
            T.StructField("status", T.StringType()),
            T.StructField("rows_in", T.LongType()),
            T.StructField("rows_out", T.LongType()),
            T.StructField("rows_reject", T.LongType()),
        ]
    )
    rows = [{"step_name": r.step_name, "status": r.status, "rows_in": r.rows_in, "rows_out": r.rows_out, "rows_reject": r.rows_reject} for r in results]
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    return events(spark, rows, schema)
