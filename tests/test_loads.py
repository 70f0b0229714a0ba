"""Restartable loads: a crash between writes followed by a rerun ends like one clean run."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ambulo import spec
from ambulo.operators import silver as silver_ops
from ambulo.plans import loads
from ambulo.plans.record_index import RecordIndex
from ambulo.plans.warehouse import Warehouse
from ambulo.session import fresh_dir
from tests.golden import golden_bronze


def _wh(spark, bronze):
    return Warehouse(spark, fresh_dir(spark, "test-wh"), {"bronze": [bronze]})


def _clean_rows(wh):
    return sorted(tuple(r) for r in wh.read("silver_clean").select(*spec.SILVER_COLUMNS).drop("load_utc").collect())


def test_silver_restart_equals_clean_run(spark):
    bronze = golden_bronze(spark, "run-1", 1).unionByName(golden_bronze(spark, "run-2", 101))
    clean = _wh(spark, bronze)
    loads.run_silver(clean, "r")
    for stop in ("rejects", "clean"):
        crashed = _wh(spark, bronze)
        try:
            loads.run_silver(crashed, "r", stop_after=stop)
        except loads.Crash:
            pass
        assert loads.silver_mark(crashed) == 0
        loads.run_silver(crashed, "r")
        assert _clean_rows(crashed) == _clean_rows(clean)
        assert crashed.read("silver_reject").count() == 12
        assert loads.silver_mark(crashed) == 118
    loads.run_silver(clean, "again")
    assert len(_clean_rows(clean)) == 12


def test_gold_restart_keeps_keys(spark):
    bronze = golden_bronze(spark)
    one = _wh(spark, bronze)
    loads.run_silver(one, "r")
    loads.run_gold(one, "g")
    two = _wh(spark, bronze)
    loads.run_silver(two, "r")
    try:
        loads.run_gold(two, "g", stop_after="dimensions")
    except loads.Crash:
        pass
    loads.run_gold(two, "g")
    fact_one = sorted(tuple(r) for r in one.own("fact").select(*spec.FACT_COLUMNS).collect())
    fact_two = sorted(tuple(r) for r in two.own("fact").select(*spec.FACT_COLUMNS).collect())
    assert fact_one == fact_two and len(fact_two) == 12
    for d in spec.DIMENSIONS:
        assert two.read(f"dim_{d.name}").groupBy(d.key).count().filter("count > 1").count() == 0
    summary = two.read("daily_summary")
    assert summary.agg(F.sum("total_incidents")).first()[0] == 12
    loads.run_gold(two, "g2")
    assert two.own("fact").count() == 12


def test_gold_reads_only_new_silver(spark):
    first = golden_bronze(spark, "run-1", 1)
    # made-up second delivery: the same lines from another county
    second = golden_bronze(spark, "run-2", 101).withColumn("incident_county", F.lit("Hill"))
    wh = _wh(spark, first.unionByName(second))
    loads.run_silver(wh, "s1", upper=18)
    g1 = loads.run_gold(wh, "g1")
    loads.run_silver(wh, "s2")
    new_silver = loads.finished_silver(wh).count() - 12
    g2 = loads.run_gold(wh, "g2")
    assert g1.rows_in == 12 and g2.rows_in == new_silver
    assert wh.own("fact").count() == 12 + new_silver
    again = loads.run_gold(wh, "g3")
    assert again.rows_in == 0
    counties = {r[0] for r in wh.read("dim_county").select("county_name").collect()}
    assert {"Lake", "Hill", "UNKNOWN"} <= counties


def _changed(spark, run_id, first_id, **values):
    rows = golden_bronze(spark, run_id, first_id)
    return rows.withColumns({name: F.lit(value) for name, value in values.items()})


# made-up values for a later delivery: new in all six dimensions
NEW_VALUES = {
    "incident_county": "Hill",
    "chief_complaint_dispatch": "Burns",
    "primary_symptom": "Cough",
    "disposition_ed": "Transferred",
    "destination_type": "Clinic",
    "provider_type_structure": "Private",
}


def test_every_silver_record_reaches_the_fact_under_its_own_members(spark):
    wh = _wh(spark, golden_bronze(spark))

    def publish(run_id, **options):
        loads.run_silver(wh, run_id, **options)
        loads.run_gold(wh, f"g-{run_id}")
        fact, clean = wh.own("fact"), loads.finished_silver(wh)
        assert clean.select("record_hash").distinct().join(fact, "record_hash", "left_anti").isEmpty()
        assert fact.count() == fact.select("encounter_key").distinct().count()
        return fact

    def complaints():
        return {r["complaint_key"]: (r["chief_complaint_dispatch"], r["chief_complaint_anatomic_loc"]) for r in wh.read("dim_complaint").collect()}

    publish("first")
    before = complaints()
    publish("idle")
    wh.attached["bronze"].append(_changed(spark, "run-2", 101, **NEW_VALUES))
    fact = publish("more")
    after = complaints()
    assert before.items() <= after.items() and len(after) > len(before)
    burns = {key for key, (complaint, _) in after.items() if complaint == "Burns"}
    assert {r[0] for r in fact.filter("run_id = 'run-2'").select("complaint_key").distinct().collect()} <= burns
    for d in spec.DIMENSIONS:
        members = wh.read(f"dim_{d.name}")
        assert members.count() == members.select(d.key).distinct().count() > 2
    wh.attached["bronze"].append(_changed(spark, "run-3", 201, incident_county="Dale"))
    publish("refresh", full_refresh=True)
    totals = {r["run_id"]: r["n"] for r in wh.read("daily_summary").groupBy("run_id").agg(F.sum("total_incidents").alias("n")).collect()}
    assert totals == {r["run_id"]: r["count"] for r in loads.finished_silver(wh).groupBy("run_id").count().collect()}


def test_silver_remembers_attached_history(spark):
    bronze = golden_bronze(spark, "run-1", 1).unionByName(golden_bronze(spark, "run-2", 101))
    more = bronze.unionByName(_changed(spark, "run-3", 201, incident_county="Hill")).unionByName(golden_bronze(spark, "run-4", 301))
    marks = spark.sql("select 'SILVER_EMS' pipeline_name, 18L last_bronze_id, timestamp_ntz'2024-01-01 00:00:00' updated_utc")
    start = lambda rows: Warehouse(spark, fresh_dir(spark, "test-wh"), {"bronze": [rows], "watermark_log": [marks]})
    clean, crashed = start(more), start(more)
    loads.run_silver(clean, "r")
    try:
        loads.run_silver(crashed, "r", stop_after="clean")
    except loads.Crash:
        pass
    loads.run_silver(crashed, "r")
    stepwise = start(more)
    for upper in (118, 218, None):
        loads.run_silver(stepwise, "r", upper=upper)
    assert _clean_rows(clean) == _clean_rows(crashed) == _clean_rows(stepwise)
    assert {r[0] for r in loads.finished_silver(clean).select("run_id").distinct().collect()} == {"run-3"}


def test_summary_survives_a_rerun_under_another_id(spark):
    wh = _wh(spark, golden_bronze(spark))
    loads.run_silver(wh, "s")
    for stop in ("fact", "summary"):
        try:
            loads.run_gold(wh, f"g-{stop}", stop_after=stop)
        except loads.Crash:
            pass
    loads.run_gold(wh, "g")
    assert wh.own("fact").count() == 12
    assert wh.read("daily_summary").agg(F.sum("total_incidents")).first()[0] == 12


def test_gold_refresh_numbers_members_from_two(spark):
    county = spark.createDataFrame([(1, "UNKNOWN", 1), (90, "Elsewhere", 0)], "county_key int, county_name string, unknown_flag int")
    wh = Warehouse(spark, fresh_dir(spark, "test-wh"), {"bronze": [golden_bronze(spark)], "dim_county": [county]})
    loads.run_silver(wh, "s")
    loads.run_gold(wh, "g", full_refresh=True)
    assert {r["county_key"]: r["county_name"] for r in wh.read("dim_county").collect()} == {1: "UNKNOWN", 2: "Lake"}


def test_entry_point_outcomes(spark):
    wh = _wh(spark, golden_bronze(spark))
    assert [(r.step_name, r.status, r.rows_in) for r in loads.run_pipeline(wh, gold_only=True)] == [("GOLD_LOAD", "SUCCESS", 0)]
    header = spark.createDataFrame([("only-a-header.csv", 1, "INCIDENT_DT")], "file_name string, line_no long, line string")
    results = loads.run_pipeline(wh, header)
    assert [(r.step_name, r.status) for r in results] == [("SILVER_LOAD", "SUCCESS"), ("GOLD_LOAD", "SUCCESS")]
    audit = wh.read("run_audit_log")
    assert audit.filter("file_name = 'only-a-header.csv' and status = 'SUCCESS' and rows_bronze = 0").count() == 1
    assert loads.run_pipeline(wh, header.drop("line"), run_id="broken") == []
    assert wh.read("run_audit_log").filter("run_id = 'broken'").first()["status"] == "FAILED"


def test_gold_full_refresh_is_repeatable(spark):
    bronze = golden_bronze(spark, "run-1", 1).unionByName(golden_bronze(spark, "run-2", 101).withColumn("incident_county", F.lit("Hill")))
    wh = _wh(spark, bronze)
    loads.run_silver(wh, "s", full_refresh=True)
    loads.run_gold(wh, "g1", full_refresh=True)
    first = sorted(tuple(r) for r in wh.own("fact").select(*spec.FACT_COLUMNS).collect())
    runs_with_summary = {r[0] for r in wh.read("daily_summary").select("run_id").distinct().collect()}
    loads.run_gold(wh, "g2", full_refresh=True)
    second = sorted(tuple(r) for r in wh.own("fact").select(*spec.FACT_COLUMNS).collect())
    assert first == second and len(first) > 12
    assert runs_with_summary == {"run-1", "run-2"}
    assert {r["county_name"] for r in wh.read("dim_county").collect()} == {"UNKNOWN", "Lake", "Hill"}


def test_gold_between_two_batches_of_one_file_loses_no_line(spark):
    rows = golden_bronze(spark)
    wh = _wh(spark, rows.unionByName(rows.withColumns({"bronze_id": F.col("bronze_id") + 18, "source_row_num": F.col("source_row_num") + 18})))
    loads.run_silver(wh, "s1", upper=3)
    loads.run_gold(wh, "g1")
    loads.run_silver(wh, "s2")
    loads.run_gold(wh, "g2")
    assert {r[0] for r in wh.own("fact").select("encounter_key").collect()} == {r[0] for r in loads.finished_silver(wh).select("silver_id").collect()}
    assert wh.own("fact").count() == wh.read("daily_summary").agg(F.sum("total_incidents")).first()[0] == 24


def test_gold_with_broken_keys_is_not_published(spark):
    wh = _wh(spark, golden_bronze(spark))
    loads.run_silver(wh, "s1")

    def second_unknown(star):  # made-up members and facts that break a key
        twin = star.members["county"].limit(1).selectExpr("77 county_key", "'unknown' county_name", "0 unknown_flag")
        return replace(star, members=star.members | {"county": star.members["county"].unionByName(twin)})

    def orphan(star):
        return replace(star, fact=star.fact.withColumn("symptom_key", F.when(F.col("encounter_key") == 1, 999).otherwise(F.col("symptom_key"))))

    tables = ("fact", "date_dim", "daily_summary", *[f"dim_{d.name}" for d in spec.DIMENSIONS])
    for run_id, amend, problem in (("g1", second_unknown, "duplicate_key"), ("g2", orphan, "orphan_key")):
        with pytest.raises(loads.BrokenKeys) as failed:
            loads.run_gold(wh, run_id, amend=amend)
        assert failed.value.problem == problem
        assert wh.read("step_log").filter(F.col("run_id") == run_id).agg(F.max_by("status", "event_utc")).first()[0] == "FAILED"
        assert all(wh.read(name) is None for name in tables)
    loads.run_gold(wh, "g3")
    wh.attached["bronze"].append(_changed(spark, "run-2", 101, **NEW_VALUES))
    before = {name: wh.read(name).count() for name in tables}
    loads.run_silver(wh, "s2")
    with pytest.raises(loads.BrokenKeys):
        loads.run_gold(wh, "g4", amend=second_unknown)
    assert {name: wh.read(name).count() for name in tables} == before
    assert loads.run_gold(wh, "g5").rows_out == wh.own("fact").count() - before["fact"] > 0


def test_records_are_found_without_moving_the_history(spark):
    index = RecordIndex(spark, fresh_dir(spark, "records"), buckets=5)
    rows = silver_ops.add_record_hash(golden_bronze(spark)).withColumnRenamed("bronze_id", "silver_id")
    assert index.find(rows) is None
    index.append(rows, "first", "silver_id")
    again = RecordIndex(spark, index.path, buckets=99)
    again.append(rows.withColumn("run_id", F.lit("run-2")), "second", "silver_id")
    wanted = rows.filter("silver_id <= 2").select("record_hash")
    found = again.find(wanted)
    hashes = {r[0] for r in wanted.collect()}
    want = {(r.record_hash, run, r.silver_id, load) for r in rows.collect() if r.record_hash in hashes for run, load in ((r.run_id, "first"), ("run-2", "second"))}
    assert {tuple(r) for r in found.collect()} == want
    plan = again.find(wanted)._jdf.queryExecution().executedPlan().toString()
    history = plan[: plan.index("Exchange")]  # the first branch of the join
    assert "Bucketed: true" in history or "SelectedBucketsCount: 5 out of 5" in history


def test_emptied_run_loses_its_summary(spark):
    first = golden_bronze(spark, "run-1", 101)
    wh = _wh(spark, first)
    loads.run_silver(wh, "s1")
    loads.run_gold(wh, "g1")
    wh.attached["bronze"].append(golden_bronze(spark, "run-0", 1))  # the same records, landed earlier
    loads.run_silver(wh, "s2", full_refresh=True)
    loads.run_gold(wh, "g2")
    assert {r[0] for r in wh.read("daily_summary").select("run_id").distinct().collect()} == {"run-0"}
