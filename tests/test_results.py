"""Results of jobs whose output SQL does not state, against plain Python over the collected rows."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ambulo import spec
from ambulo.operators.silver import next_batch
from ambulo.plans import audit, gold, quality, reports
from ambulo.plans.inputs import bronze, silver, table
from ambulo.plans.silver import classify_reject_reason, record_fingerprint


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def clean(spark, folder):
    return silver(spark, folder).collect()


def test_next_batch_takes_the_lowest_ids(spark, folder):
    rows = bronze(spark, folder)
    ids = sorted({r["bronze_id"] for r in rows.select("bronze_id").collect()})
    batch = next_batch(rows, ids[4], 7)
    assert batch.columns == rows.columns
    assert sorted({r["bronze_id"] for r in batch.collect()}) == ids[5:12]
    assert next_batch(rows, ids[-1], 7).isEmpty()


def test_milestones_that_run_backwards(spark, folder, clean):
    want = set()
    for row in clean:
        times = [(name, row[name]) for name in spec.MILESTONES if row[name] is not None]
        for (first, a), (second, b) in zip(times, times[1:]):
            if a > b:
                want.add((row["silver_id"], first, second, int((a - b).total_seconds())))
    assert {tuple(r) for r in reports.milestone_order_anomalies(spark, folder).collect()} == want


def test_quantiles_are_close_in_rank(spark, folder, clean):
    minutes = defaultdict(list)
    for row in clean:
        if row["provider_to_scene_mins"] is not None:
            minutes[row["incident_county"].upper()].append(row["provider_to_scene_mins"])
    got = {r["county_group"]: r for r in reports.approx_response_quantiles(spark, folder).collect()}
    assert {c: r["encounters"] for c, r in got.items()} == {c: len(v) for c, v in minutes.items()}
    for county, values in minutes.items():
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            below, upto = (sum(test(v) for v in values) for test in (lambda v: v < got[county][name], lambda v: v <= got[county][name]))
            assert below - 1 <= q * len(values) + 0.01 * len(values) and upto + 1 >= q * len(values) - 0.01 * len(values)


def test_distinct_estimates(spark, folder):
    runs = {r["bronze_id"]: r["run_id"] for r in bronze(spark, folder).select("bronze_id", "run_id").collect()}
    hashes = defaultdict(set)
    for row in record_fingerprint(spark, folder).collect():
        hashes[runs[row["bronze_id"]]].add(row["record_hash"])
        hashes[None].add(row["record_hash"])
    for row in quality.approx_distinct_fingerprints(spark, folder).collect():
        assert abs(row["distinct_estimate"] - len(hashes[row["run_id"]])) <= 0.1 * len(hashes[row["run_id"]]) + 1


def test_sample_of_rejects(spark, folder):
    reasons = {r["bronze_id"]: r["error_type"] for r in classify_reject_reason(spark, folder).collect() if r["error_type"]}
    drawn = [tuple(r) for r in quality.stratified_reject_sample(spark, folder, n=5).orderBy("bronze_id").collect()]
    assert all(reasons[bronze_id] == reason for reason, bronze_id, *_ in drawn)
    assert Counter(reason for reason, *_ in drawn) == {reason: min(5, n) for reason, n in Counter(reasons.values()).items()}
    assert drawn == [tuple(r) for r in quality.stratified_reject_sample(spark, folder, n=5).orderBy("bronze_id").collect()]


def test_stale_and_miscounted_runs(spark, folder):
    events = table(spark, folder, "run_audit_log").collect()
    held, latest = Counter(r["run_id"] for r in bronze(spark, folder).select("run_id").collect()), max(e["event_utc"] for e in events if e["event_utc"])
    issues = {(r["run_id"], r["issue"]): r for r in audit.stale_running_runs(spark, folder).collect()}
    status = {r["run_id"]: r for r in audit.run_audit_status(spark, folder).collect()}
    stale = {i for i, r in status.items() if r["status"] == "RUNNING" and (latest - r["started_utc"]).total_seconds() > 24 * 3600}
    assert {i for i, issue in issues if issue == "stale"} == stale
    for (run_id, issue), row in issues.items():
        assert row["bronze_rows"] == held[run_id]
        assert issue == "stale" or row["logged_rows"] != held[run_id]


def test_step_durations(spark, folder):
    groups = defaultdict(list)
    for row in audit.step_metrics(spark, folder).collect():
        groups[row["step_name"], row["started_utc"].date().replace(day=1) if row["started_utc"] else None].append(row)
    got = {(r["step_name"], r["month"]): r for r in audit.step_duration_stats(spark, folder).collect()}
    assert set(got) == set(groups)
    for key, steps in groups.items():
        seconds = [(s["ended_utc"] - s["started_utc"]).total_seconds() for s in steps if s["ended_utc"] and s["started_utc"]]
        states = Counter(s["status"] for s in steps)
        assert tuple(got[key][2:5]) == (len(steps), states["FAILED"], states["STARTED"])
        assert got[key]["max_seconds"] == (max(seconds) if seconds else None)
        assert got[key]["avg_seconds"] == (pytest.approx(sum(seconds) / len(seconds)) if seconds else None)


def test_repeated_dimension_keys(spark, folder):
    county = table(spark, folder, "county_dim").collect()
    want = {("county", "primary", str(k), n) for k, n in Counter(r["county_key"] for r in county).items() if n > 1}
    want |= {("county", "natural", k, n) for k, n in Counter(r["county_name"] and r["county_name"].upper() for r in county).items() if n > 1}
    assert {tuple(r) for r in gold.dimension_duplicate_keys(spark, folder).where("dimension = 'county'").collect()} == want


def test_unknown_members(spark, small):
    seeded = {r["dimension"]: r for r in gold.seed_unknown_members(spark, small).collect()}
    assert set(seeded) == {d.name for d in spec.DIMENSIONS}
    for name in ("county", "provider"):
        keys = [r[f"{name}_key"] for r in table(spark, small, f"{name}_dim").where(F.col("unknown_flag") == 1).collect()]
        assert (seeded[name]["unknown_key"], seeded[name]["added"]) == (min(keys, default=1), not keys)
    assert all(seeded[d]["added"] and seeded[d]["unknown_key"] == 1 for d in seeded if d not in ("county", "provider"))


def test_star_agrees_with_silver(spark, small):
    rows = silver(spark, small).collect()
    shares = {r["key_name"]: r for r in gold.unknown_member_share(spark, small).collect()}
    assert len(shares) == 7 and {r["rows"] for r in shares.values()} == {len(rows)}
    assert shares["destination_type_key"]["unknown_rows"] == sum(r["destination_type"] in (None, "UNKNOWN") for r in rows)
    totals = gold.summary_fact_reconciliation(spark, small).collect()
    assert {r["difference"] for r in totals} == {0} and sum(r["fact_total"] for r in totals) == len(rows)
    want = Counter((r["incident_date"], r["incident_county"].upper()) for r in rows)
    assert {(r["incident_date"], r["county_group"]): r["summary_total"] for r in totals} == want
