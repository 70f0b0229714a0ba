import itertools
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F

from ambulo import spec
from ambulo.operators import edits
from ambulo.operators.edits import connected_components, edit_pairs
from ambulo.operators.history import asof_lookup
from ambulo.operators.profiling import width_overflow
from ambulo.operators.reconcile import outstanding
from ambulo.operators.silver import silver_full
from ambulo.plans.history import encounter_link_components
from ambulo.session import checkpoint_root


def made_up_records(spark, n):
    """Valid lines with a complaint and a place of their own; the last is an edit of the first."""
    same = {"incident_dt": "2024-01-05", "incident_county": "Orla"} | {c: "Y" for c in spec.FLAG_COLUMNS}
    own = {"chief_complaint_dispatch": F.col("id").cast("string"), "chief_complaint_anatomic_loc": (F.col("id") % (n - 1)).cast("string")}
    raw = [own.get(c, F.lit(same.get(c, "a"))).alias(c) for c in spec.RAW_COLUMNS]
    file = [F.lit("r").alias("run_id"), F.lit("f").alias("file_name"), F.lit(None).cast("timestamp_ntz").alias("load_utc")]
    return spark.range(n).select((F.col("id") + 1).alias("bronze_id"), *file, (F.col("id") + 1).alias("source_row_num"), *raw)


def bytes_kept(spark, job):
    """What a job returns, and the bytes of the checkpoints that it writes."""
    parts = lambda: {p: p.stat().st_size for p in Path(checkpoint_root(spark).removeprefix("file:")).rglob("part-*")}
    before = parts()
    rows = job().collect()
    return rows, sum(size for p, size in parts().items() if p not in before)


def test_edit_pairs_keep_little_of_records_without_edits(spark):
    rows = made_up_records(spark, 5000).withColumnRenamed("bronze_id", "silver_id")
    found, kept = bytes_kept(spark, lambda: edit_pairs(rows, spec.RAW_COLUMNS))
    assert [tuple(r) for r in found] == [(5000, 1, "chief_complaint_dispatch")]
    assert kept < 200 * 5000


def test_values_of_edited_records_stay_where_they_lie(spark, monkeypatch):
    # made-up lines: each second one is the line before it with another symptom
    rows = made_up_records(spark, 100).withColumnRenamed("bronze_id", "silver_id")
    pair = F.floor((F.col("silver_id") - 1) / 2).cast("string")
    symptom = (F.col("silver_id") % 2).cast("string")
    rows = rows.withColumns({"chief_complaint_dispatch": pair, "chief_complaint_anatomic_loc": pair, "primary_symptom": symptom})
    plans, store = [], edits.stored
    monkeypatch.setattr(edits, "stored", lambda found, label: plans.append(found._jdf.queryExecution().executedPlan().toString()) or store(found, label))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if all tables were large
    try:
        found = {tuple(r) for r in edits.edit_pairs(rows, spec.RAW_COLUMNS).collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == {(i + 1, i, "primary_symptom") for i in range(1, 100, 2)}
    reading_values = [plan for plan in plans if "xxhash64" in plan]
    assert reading_values and not any("SortMergeJoin" in plan for plan in reading_values)


def test_edit_pairs_match_brute_force(spark):
    # made-up records: chains of single-column edits, copies and unrelated rows
    rows = [
        (1, "a", "x", "1"), (2, "a", "x", "2"), (3, "a", "y", "2"), (4, "b", "q", "9"),
        (5, "a", "x", "1"), (6, "A ", "x", "3"), (7, "z", "z", "z"), (8, None, "x", "1"),
    ]
    df = spark.createDataFrame(rows, "silver_id long, c1 string, c2 string, c3 string")
    got = {(r[0], r[1], r[2]) for r in edit_pairs(df, ["c1", "c2", "c3"]).collect()}

    def norm(v):
        return (v or "").strip().upper()

    want = set()
    for a, b in itertools.permutations(rows, 2):
        if a[0] <= b[0]:
            continue
        diffs = [i for i in range(1, 4) if norm(a[i]) != norm(b[i])]
        if len(diffs) == 1:
            want.add((a[0], b[0], ["c1", "c2", "c3"][diffs[0] - 1]))
    assert got == want


def test_components_match_union_find(spark):
    edges = [(2, 1), (3, 2), (5, 4), (9, 8), (8, 7), (7, 5), (12, 11)]
    df = spark.createDataFrame(edges, "a long, b long")
    got = {r["vertex"]: r["component_id"] for r in connected_components(df, "a", "b").collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    assert got == {v: find(v) for e in edges for v in e}


def test_versions_in_effect_on_a_date(spark):
    # made-up members: a change of version on a date, a missing attribute, an unknown member and a date before any version
    day = date.fromisoformat
    versions = [(2, "Fire", None, day("1900-01-01"), day("2024-02-01")), (3, "FIRE", None, day("2024-02-01"), day("9999-12-31")), (4, "Air", "x", day("2024-01-01"), day("9999-12-31"))]
    facts = [(1, "fire", None, day("2024-01-31")), (2, "fire", None, day("2024-02-01")), (3, "air", "X", day("2023-12-31")), (4, "air", None, day("2024-03-01")), (5, "AIR", "x", day("2024-03-01"))]
    v = spark.createDataFrame(versions, "k int, a string, b string, effective_start date, effective_end date")
    f = spark.createDataFrame(facts, "id long, a string, b string, on date")
    assert {tuple(r) for r in asof_lookup(f, v, ["a", "b"], "k", "on", "id", 1).collect()} == {(1, 2), (2, 3), (3, 1), (4, 1), (5, 4)}


def test_edit_chains_keep_little_of_records_without_edits(spark, tmp_path):
    made_up_records(spark, 5000).write.parquet(f"{tmp_path}/ems_raw.parquet")
    found, kept = bytes_kept(spark, lambda: encounter_link_components(spark, str(tmp_path)))
    assert {tuple(r) for r in found} == {(1, 1), (5000, 1)}
    assert kept < 300 * 5000


def test_versions_of_rejects_are_not_broadcast(spark):
    # made-up lines: the reject v1 has a valid version, v2 has none
    rejects = spark.createDataFrame([("h1", 1, "f", 1, "x", "v1"), ("h2", 2, "f", 2, "x", "v2")], "record_hash string, bronze_id long, file_name string, source_row_num long, error_type string, version string")
    found = outstanding(rejects, spark.createDataFrame([("v1",), ("v3",)], "version string"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert [r["record_hash"] for r in found.collect()] == ["h2"]


def test_rows_without_long_values_leave_before_the_joins(spark):
    bronze = made_up_records(spark, 5).withColumn("primary_symptom", F.when(F.col("bronze_id") == 2, F.repeat(F.lit("a"), 300)).otherwise("a"))
    found = width_overflow(silver_full(bronze), ["primary_symptom", "destination_type"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("greatest(")  # what is below the join happens before it
    assert [tuple(r) for r in found.collect()] == [(2, "primary_symptom", 300)]
