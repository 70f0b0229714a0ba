from pyspark.sql import functions as F
from ambulo.operators import  silver
from ambulo.plans import gold
from ambulo.plans.gold import build_star
from tests.golden import golden_bronze


def test_existing_members_keep_keys(spark):
    clean = silver.silver_full(golden_bronze(spark))
    # a made-up existing county dimension: unknown member, a member in other case, a gap in keys
    county = spark.createDataFrame([(1, "UNKNOWN", 1), (7, "LAKE", 0), (9, "Other", 0)], "county_key int, county_name string, unknown_flag int")
    star = build_star(spark, clean, {"county": county})
    members = {r["county_key"]: r["county_name"] for r in star.members["county"].collect()}
    assert members == {1: "UNKNOWN", 7: "LAKE", 9: "Other"}
    assert {r["county_key"] for r in star.fact.select("county_key").collect()} == {1, 7}


def test_many_new_members_use_range_numbering(spark):
    from ambulo.operators import dimensions as dims

    # made-up stacked values for two dimensions, 
    rows = [("a", f"v{i:03d}", None, None, (i, 0)) for i in range(50)] + [("b", f"w{i:03d}", None, None, (i, 0)) for i in range(30)]
    values = spark.createDataFrame(rows, "dimension string, __a0 string, __a1 string, __a2 string, __o struct<s:int,r:int>")
    start_a = spark.createDataFrame([(1, "UNKNOWN", 1)], "ka int, name string, unknown_flag int")
    start_b = spark.createDataFrame([(7, "UNKNOWN", 1)], "kb int, name string, unknown_flag int")
    starts = {"a": (start_a, "ka", ["name"], False), "b": (start_b, "kb", ["name"], False)}
    merged = {(r[0], r[1], r[2]) for r in dims.merge_many(values, starts).collect()}
    assert merged == {("a", i + 2, f"v{i:03d}") for i in range(50)} | {("b", i + 8, f"w{i:03d}") for i in range(30)}


def test_long_texts_do_not_make_facts_move(spark):
    # made-up complaints with a long note each, together well above what Spark broadcasts by itself
    clean = silver.silver_full(golden_bronze(spark)).filter("silver_id = 1").crossJoin(spark.range(9000).withColumnRenamed("id", "n"))
    note = F.concat(*[F.sha2(F.concat(F.lit(str(i)), F.col("n").cast("string")), 512) for i in range(20)])
    clean = clean.withColumns({"silver_id": F.col("n") + 1, "chief_complaint_dispatch": note}).drop("n")
    star = build_star(spark, clean, {})
    assert "SortMergeJoin" not in star.fact._jdf.queryExecution().executedPlan().toString()
    texts = star.members["complaint"].select("complaint_key", F.col("chief_complaint_dispatch").alias("text"))
    found = star.fact.select("complaint_key", F.col("encounter_key").alias("silver_id")).join(texts, "complaint_key").join(clean, "silver_id")
    assert found.filter("text = chief_complaint_dispatch").count() == 9000


def test_reconciliation_types_rows_once(spark, small):
    found = gold.summary_fact_reconciliation(spark, small)
    assert "regexp_replace" not in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.count() > 0 and found.filter("difference <> 0").count() == 0
