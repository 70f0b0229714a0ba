"""Skew-safe reports compared with a brute-force whole-key window over the same rows."""

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ambulo.operators import history, reports
from ambulo.plans.inputs import silver


def test_bursts_match_whole_county_window(spark, medium):
    s = silver(spark, medium).checkpoint()
    g = s.withColumn("county_group", F.upper("incident_county"))
    w = Window.partitionBy("county_group").orderBy("incident_dttm")
    gap = F.timestamp_diff("SECOND", F.lag("incident_dttm").over(w), F.col("incident_dttm"))
    b = g.withColumn("new", F.when(gap.isNull() | (gap > 1800), 1).otherwise(0))
    b = b.withColumn("bid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    want = {tuple(r) for r in b.groupBy("county_group", "bid").agg(F.min("incident_dttm"), F.max("incident_dttm"), F.count("*")).drop("bid").collect()}
    got = {tuple(r) for r in reports.incident_bursts(s).collect()}
    assert got == want


def test_scd2_matches_whole_key_window(spark, medium):
    s = silver(spark, medium).checkpoint()
    k = (
        s.filter(F.col("provider_type_service_level").isNotNull())
        .withColumn("k1", F.coalesce(F.upper("provider_type_structure"), F.lit("")))
        .withColumn("k2", F.coalesce(F.upper("provider_type_service"), F.lit("")))
    )
    w = Window.partitionBy("k1", "k2").orderBy("incident_dttm", "silver_id")
    k = k.withColumn("prev", F.lag(F.upper("provider_type_service_level")).over(w))
    st = k.filter(F.col("prev").isNull() | (F.col("prev") != F.upper("provider_type_service_level")))
    st = st.withColumn("n", F.row_number().over(w)).withColumn("nx", F.lead("incident_date").over(w))
    want = {
        tuple(r)
        for r in st.select(
            "provider_type_structure", "provider_type_service", "provider_type_service_level",
            F.when(F.col("n") == 1, F.lit("1900-01-01").cast("date")).otherwise(F.col("incident_date")),
            F.coalesce("nx", F.lit("9999-12-31").cast("date")),
            F.col("nx").isNull(),
        ).collect()
    }
    got = {
        tuple(r)
        for r in history.scd2_versions(
            s, ["provider_type_structure", "provider_type_service"], "provider_type_service_level", "incident_dttm", "silver_id", "incident_date"
        ).collect()
    }
    assert got == want


def test_top_complaints_keep_ties(spark):
    # made-up clean rows: two complaints tie for first place in one county
    rows = [(1, "Lake", "Fall"), (2, "lake", "fall"), (3, "Lake", "Burn"), (4, "Lake", "Burn"), (5, "Lake", "Cut"), (6, "Hill", "Cut")]
    df = spark.createDataFrame(rows, "silver_id long, incident_county string, chief_complaint_dispatch string")
    got = {tuple(r) for r in reports.top_complaints(df, k=1).collect()}
    assert got == {("Lake", "Fall", 2, 1), ("Lake", "Burn", 2, 1), ("Hill", "Cut", 1, 1)}


def test_redelivered_run_is_found(spark):
    from ambulo.operators import profiling
    from ambulo.operators import silver as silver_ops
    from tests.golden import golden_bronze

    first = golden_bronze(spark, "run-1", 1)
    again = golden_bronze(spark, "run-2", 101)
    edited = golden_bronze(spark, "run-3", 201).withColumn("incident_county", F.lit("Hill"))
    hashed = silver_ops.add_record_hash(first.unionByName(again).unionByName(edited))
    got = [(r["run_id"], r["first_run_id"], r["rows"]) for r in profiling.redelivered_runs(hashed).collect()]
    assert got == [("run-2", "run-1", 18)]
    twins = {(r["run_id"], r["copies"], r["first_source_row_num"]) for r in profiling.within_run_twins(hashed).collect()}
    assert ("run-1", 3, 1) in twins
