"""Nightly cycles, folder landing, withdrawn loads and the reports on deliveries, on small made-up tables."""

from collections import Counter
from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import functions as F

from ambulo import spec
from ambulo.operators import profiling, reconcile, reports
from ambulo.operators import silver as silver_ops
from ambulo.plans import loads, runs
from ambulo.plans.warehouse import Warehouse
from ambulo.session import fresh_dir
from tests.golden import golden_bronze


def _silver_state(wh):
    return {(r["silver_id"], r["run_id"], r["record_hash"]) for r in loads.finished_silver(wh).collect()}


def _expected(bronze):
    return {(r["silver_id"], r["run_id"], r["record_hash"]) for r in silver_ops.silver_full(bronze).collect()}


def test_batches_end_as_one_load_and_resume(spark):
    # made-up deliveries: the second repeats the first, the third is new
    bronze = (
        golden_bronze(spark, "run-1", 1)
        .unionByName(golden_bronze(spark, "run-2", 101))
        .unionByName(golden_bronze(spark, "run-3", 201).withColumn("incident_county", F.lit("Hill")))
    )
    wh = Warehouse(spark, fresh_dir(spark, "test-wh"), {"bronze": [bronze]})
    loads.run_silver(wh, "a", upper=118, load_rows=1000)
    try:
        loads.run_silver(wh, "b", load_rows=7, stop_after="clean")
    except loads.Crash:
        pass
    assert loads.silver_mark(wh) == 118
    result = loads.run_silver(wh, "c", load_rows=7)
    assert result.rows_in == 18 and loads.silver_mark(wh) == 218
    assert _silver_state(wh) == _expected(bronze)


def test_withdrawn_load_leaves_and_copies_return(spark):
    first, copy = golden_bronze(spark, "run-1", 1), golden_bronze(spark, "run-2", 101)
    extra = golden_bronze(spark, "run-1", 51).withColumn("incident_county", F.lit("Hill"))
    later = golden_bronze(spark, "run-3", 201)
    bronze = first.unionByName(extra).unionByName(copy).unionByName(later)
    wh = Warehouse(spark, fresh_dir(spark, "test-wh"), {"bronze": [bronze]})
    loads.run_silver(wh, "s")
    loads.run_gold(wh, "g")
    before = _silver_state(wh)
    changes = {(r["silver_id"], r["run_id"], r["record_hash"], r["change"]) for r in loads.withdraw_run(wh, "run-1").collect()}
    loads.run_gold(wh, "g2")
    after = _expected(bronze.filter("run_id != 'run-1'"))
    assert _silver_state(wh) == after
    assert changes == {(*r, "removed") for r in before - after} | {(*r, "restored") for r in after - before}
    assert {r[0] for r in wh.own("fact").select("encounter_key").collect()} == {r[0] for r in after}
    summary = {r["run_id"]: r["n"] for r in wh.read("daily_summary").groupBy("run_id").agg(F.sum("total_incidents").alias("n")).collect()}
    assert summary == Counter(r[1] for r in after)
    assert wh.own("silver_reject").filter("run_id = 'run-1'").isEmpty()
    for again in ("run-1", "no-such-run"):
        assert loads.withdraw_run(wh, again).isEmpty()
    loads.run_silver(wh, "refresh", full_refresh=True)
    assert _silver_state(wh) == after


def test_nights_add_each_new_record_once(spark, small):
    rows = runs.nightly_warehouse_cycle(spark, small).collect()
    known = {r[0] for r in silver_ops.silver_full(spark.read.parquet(f"{small}/ems_raw.parquet")).select("record_hash").collect()}
    lines = spark.read.parquet(f"{small}/ems_deliveries.parquet").filter("line_no > 1").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault((r["night"], r["file_name"]), []).append((r["line_no"] - 1, r["line"].split(",", 21)))
    expected = set()
    data = [(night, name, no, *(v + [""] * (22 - len(v)))) for (night, name), part in by_file.items() for no, v in part]
    fields = ", ".join(f"{c} string" for c in spec.RAW_COLUMNS)
    raw = spark.createDataFrame(data, f"night long, run_id string, bronze_id long, {fields}")
    typed = silver_ops.classify_narrow(raw, ("night", "run_id")).filter("error_type is null").collect()
    wide = {(d[0], d[1]) for d in data if any(len(v) > spec.RAW_WIDTHS[c] for c, v in zip(spec.RAW_COLUMNS, d[3:]))}
    for file in sorted(set(by_file) - wide):
        mine = [r for r in typed if (r["night"], r["run_id"]) == file and r["record_hash"] not in known]
        expected |= {(*file, r["bronze_id"], r["record_hash"]) for r in mine}
        known |= {r["record_hash"] for r in mine}
    assert {(r["night"], r["file_name"], r["source_row_number"], r["record_hash"]) for r in rows} == expected
    assert len(rows) == len(expected) > 0
    texts = {(d[0], d[1], d[2]): dict(zip(spec.RAW_COLUMNS, d[3:])) for d in data}
    for r in rows:
        line = texts[r["night"], r["file_name"], r["source_row_number"]]
        assert r["county_name"] == line["incident_county"].strip(" ").upper()
        assert r["disposition_ed"] == (line["disposition_ed"].strip(" ").upper() or "UNKNOWN")
        pair = [line[c].strip(" ").upper() or None for c in ("primary_symptom", "provider_impression_primary")]
        assert [r["primary_symptom"], r["provider_impression_primary"]] == (pair if any(pair) else ["UNKNOWN"] * 2)


def test_peak_matches_counting_by_hand(spark):
    start = datetime(2024, 1, 1, 22)
    at = lambda minutes: None if minutes is None else start + timedelta(minutes=minutes)
    spans = [("Lake", 0, 30, None), ("lake", 10, 30, 20), ("LAKE", 30, 200, None), ("Lake", 150, 160, 170), ("Lake", 150, 160, 170),
             ("Lake", 5, None, None), ("Lake", None, 9, 9), ("Lake", 9, 9, 3), ("Hill", 0, 4000, None), ("Hill", 3000, 3001, None)]
    rows = [(i, c, at(b), at(e1), at(e2)) for i, (c, b, e1, e2) in enumerate(spans)]
    df = spark.createDataFrame(rows, "silver_id long, incident_county string, b timestamp_ntz, e1 timestamp_ntz, e2 timestamp_ntz")
    got = {tuple(r) for r in reports.peak_in_progress(df, "b", ["e1", "e2"]).collect()}
    assert got == {
        ("LAKE", date(2024, 1, 1), 2, at(10)), ("LAKE", date(2024, 1, 2), 3, at(150)),
        ("HILL", date(2024, 1, 1), 1, at(0)), ("HILL", date(2024, 1, 4), 2, at(3000)),
    }


def test_drift_equals_the_definition(spark):
    loaded = {"b": ["x", "x", "y", None], "a": ["x", "x", "y", None], "c": ["z", "x", None], "d": ["w"]}
    rows = [(i, run, v) for i, (run, v) in enumerate((run, v) for run, values in loaded.items() for v in values)]
    df = spark.createDataFrame(rows, "bronze_id long, run_id string, c string")
    expected, earlier = {}, []
    for run, values in loaded.items():
        if earlier:
            share = lambda part, v: Fraction(part.count(v), len(part))
            drift = sum(abs(share(values, v) - share(earlier, v)) for v in {*values, *earlier}) / 2
            expected[run] = (len(values), float(drift), len({*values} - {*earlier}))
        earlier = earlier + values
    assert {r["run_id"]: (r["rows"], r["drift"], r["new_values"]) for r in profiling.value_drift(df, ["c"]).collect()} == expected


def test_outstanding_rejects_need_a_valid_version(spark):
    rejects = spark.createDataFrame(
        [("h1", 5, "v1"), ("h1", 3, "v1"), ("h2", 4, "v2"), ("h3", 9, "v1")], "record_hash string, bronze_id long, version string"
    ).withColumns({"file_name": F.lit("f"), "source_row_num": F.col("bronze_id"), "error_type": F.lit("MISSING_COUNTY")})
    valid = spark.createDataFrame([("v2",), ("v2",)], "version string")
    got = {(r["record_hash"], r["bronze_id"], r["lines"]) for r in reconcile.outstanding(rejects, valid).collect()}
    assert got == {("h1", 3, 2), ("h3", 9, 1)}


def test_each_landed_load_is_published_once(spark, monkeypatch):
    # made-up loads of different counties; members that repeat a key stop the second attempt
    places = [("run-1", 1, "Lake"), ("run-2", 101, "Hill"), ("run-3", 201, "Moor"), ("run-4", 301, "Fen")]
    parts = [golden_bronze(spark, run, first).withColumn("incident_county", F.lit(county)) for run, first, county in places]
    wh = Warehouse(spark, fresh_dir(spark, "test-wh"), {"bronze": [parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])]})
    loads.run_silver(wh, "s")
    asked, run_gold = [], loads.run_gold
    monkeypatch.setattr(loads, "run_gold", lambda wh, run_id, runs, amend: asked.append(list(runs)) or run_gold(wh, run_id, runs=runs, amend=amend))

    def twice(star):
        star.members["county"] = star.members["county"].unionByName(star.members["county"])
        return star

    rows = runs.publish_run_by_run(wh, {2: twice}.get).orderBy("attempt").collect()
    assert [(r["status"], r["problem"]) for r in rows] == [("SUCCESS", None), ("FAILED", "duplicate_key"), ("SUCCESS", None), ("SUCCESS", None)]
    assert asked == [["run-1"], ["run-2"], ["run-2", "run-3"], ["run-4"]]
    sizes = Counter(r[1] for r in _silver_state(wh))
    assert [r["facts_added"] for r in rows] == [sizes["run-1"], 0, sizes["run-2"] + sizes["run-3"], sizes["run-4"]]
    assert wh.own("fact").count() == rows[-1]["fact_rows"] == sum(sizes.values())


def test_withdrawal_keeps_only_fingerprints_of_copies(spark, monkeypatch):
    bronze = golden_bronze(spark, "run-1", 1).unionByName(golden_bronze(spark, "run-2", 101))
    wh = Warehouse(spark, fresh_dir(spark, "test-wh"), {"bronze": [bronze]})
    loads.run_silver(wh, "s")
    kept, store = {}, loads.stored
    monkeypatch.setattr(loads, "stored", lambda rows, label: kept.setdefault(label, rows.columns) and store(rows, label))
    loads.withdraw_run(wh, "run-1")
    assert {label: sorted(columns) for label, columns in kept.items()} == {"copies": ["record_hash", "run_id", "silver_id"]}
    assert _silver_state(wh) == _expected(bronze.filter("run_id = 'run-2'"))
