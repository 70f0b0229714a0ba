from datetime import date

from pyspark.sql import functions as F

from ambulo.operators import silver
from ambulo.plans.silver import known_record_filter
from tests.golden import golden_bronze


def test_twins_modes(spark):
    bronze = golden_bronze(spark)
    run_mode = silver.silver_full(bronze, twins="run")
    assert run_mode.count() == 12
    first = {r[0] for r in silver.silver_full(bronze, twins="first").select("silver_id").collect()}
    assert len(first) == 10 and 2 not in first and 3 not in first
    typed = silver.standardize(bronze).filter(F.col("error_type").isNull())
    batch = {r[0] for r in silver.drop_known_records(typed, None, twins="batch", mark=0, batch_size=2).select("silver_id").collect()}
    assert 2 in batch and 3 not in batch


def test_cleaned_values(spark):
    rows = {r["silver_id"]: r for r in silver.silver_full(golden_bronze(spark)).collect()}
    assert rows[3]["incident_county"] == "lake"
    assert rows[4]["injury_flg"] == "Y"
    assert rows[11]["injury_flg"] is None and rows[11]["naloxone_given_flg"] is None
    assert rows[12]["provider_to_scene_mins"] is None and rows[12]["provider_to_destination_mins"] == -3
    assert rows[12]["unit_left_scene_dttm"] is None
    assert rows[17]["incident_date"] == date(2024, 1, 8)


def test_redelivery_and_known_hashes(spark):
    first = golden_bronze(spark, "run-1", 1)
    again = golden_bronze(spark, "run-2", 101)
    both = first.unionByName(again)
    clean = silver.silver_full(both)
    assert {r[0] for r in clean.select("run_id").distinct().collect()} == {"run-1"}
    known = silver.known_hashes_from_bronze(both, 18)
    fresh, rejects = silver.silver_increment(both, 18, None, known)
    assert fresh.count() == 0 and rejects.count() == 6


def test_rejects_once_per_line(spark):
    bronze = golden_bronze(spark)
    twice = bronze.unionByName(bronze.withColumn("bronze_id", F.col("bronze_id") + 100))
    rejects = silver.new_rejects(silver.reject_rows(silver.standardize(twice)))
    assert rejects.count() == 6
    assert rejects.agg(F.max("reject_id")).first()[0] < 100
    msg = rejects.filter("reject_id = 5").first()["error_message"]
    assert msg == "Row rejected in silver validation. BronzeId=5"


def test_rows_with_ids_finds_exactly_the_given_ids(spark):
    ids = [1, 63, 64, 65, 127, 128, 4_000_000_000, 2**62 + 1]
    rows = spark.createDataFrame([(i + d,) for i in ids for d in (0, 2)], "bronze_id long")
    wanted = spark.createDataFrame([(i,) for i in ids], "bronze_id long")
    expected = sorted(i + d for i in ids for d in (0, 2) if i + d in ids)
    assert sorted(r[0] for r in silver.rows_with_ids(rows, wanted).collect()) == expected


def test_loaded_rows_stay_where_they_lie(spark):
    """Whole rows are not shuffled to find which of them load."""
    clean = silver.silver_full(golden_bronze(spark))
    plan = clean._jdf.queryExecution().optimizedPlan().toString()
    joined = plan[plan.index("Join LeftSemi") :]
    assert "rightHint=(strategy=broadcast)" in joined.splitlines()[0]


def test_known_record_filter_with_pending_rows(spark, tmp_path):
    bronze = golden_bronze(spark, "run-1", 1).unionByName(golden_bronze(spark, "run-2", 101))
    bronze.write.parquet(f"{tmp_path}/ems_raw.parquet")
    mark = "'SILVER_EMS' pipeline_name", "9L last_bronze_id", "timestamp_ntz'2024-02-01 00:00:00' updated_utc"
    spark.range(1).selectExpr(*mark).write.parquet(f"{tmp_path}/watermark_log.parquet")
    valid = silver.standardize(silver.rows_after(bronze, 9)).filter("error_type is null")
    expected = silver.drop_known_records(valid, silver.known_hashes_from_bronze(bronze, 9)).select("silver_id", "run_id", "record_hash")
    found = known_record_filter(spark, str(tmp_path))
    assert expected.count() > 0 and sorted(found.collect()) == sorted(expected.collect())
