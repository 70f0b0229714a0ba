import re
from datetime import datetime

from pyspark.sql import functions as F

from ambulo import spec
from ambulo.functions import normalize_flag, parse_int, parse_timestamp, record_hash, timestamp_form
from ambulo.operators import profiling, silver
from tests.golden import EXPECTED_ERRORS, ROW1_HASH, golden_bronze


def test_timestamp_forms(spark):
    cases = {
        "2024-01-06": (datetime(2024, 1, 6), "iso_date"),
        "2024-01-07 23:59:59.7": (datetime(2024, 1, 8), "iso_datetime"),
        "2024-01-06 23:40:00.49": (datetime(2024, 1, 6, 23, 40), "iso_datetime"),
        "1/6/2024 1:05 PM": (datetime(2024, 1, 6, 13, 5), "us_12h"),
        "1/6/2024 12:05 am": (datetime(2024, 1, 6, 0, 5), "us_12h"),
        "1/6/2024 13:05": (datetime(2024, 1, 6, 13, 5), "us_24h"),
        "1/6/2024": (datetime(2024, 1, 6), "us_date"),
        "20240106": (datetime(2024, 1, 6), "compact_date"),
        " 2024-1-6T7:05 ": (datetime(2024, 1, 6, 7, 5), "iso_datetime"),
        "2024-02-30": (None, "invalid"),
        "13/45/2023": (None, "invalid"),
        "2024-01": (None, "invalid"),
        "1/6/2024 13:05 PM": (None, "invalid"),
        "2024-01-06 24:00:00": (None, "invalid"),
        "pending": (None, "invalid"),
        "": (None, "blank"),
        None: (None, "blank"),
    }
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r["v"]: (r["ts"], r["form"]) for r in df.select("v", parse_timestamp("v").alias("ts"), timestamp_form("v").alias("form")).collect()}
    assert got == cases


def test_ints_and_flags(spark):
    ints = {"12.5": None, "-3": -3, "+4": 4, "1,5": None, "n/a": None, " 7 ": 7, "99999999999": None, "\t5": None, None: None}
    df = spark.createDataFrame([(k,) for k in ints], "v string")
    assert {r[0]: r[1] for r in df.select("v", parse_int("v")).collect()} == ints
    flags = {"Y": "Y", " yes ": "Y", "1": "Y", "TRUE": "Y", "t": "Y", "No": "N", "0": "N", "f": "N", "": None, None: None, "maybe": "X", "2": "X", "N/A": "X"}
    df = spark.createDataFrame([(k,) for k in flags], "v string")
    assert {r[0]: r[1] for r in df.select("v", normalize_flag("v")).collect()} == flags


def test_golden_hash_and_rules(spark):
    bronze = golden_bronze(spark)
    hashed = bronze.select("bronze_id", record_hash(list(spec.HASH_ORDER)).alias("h")).collect()
    hashes = {r["bronze_id"]: r["h"] for r in hashed}
    assert hashes[1] == ROW1_HASH
    assert hashes[2] == hashes[1] == hashes[3]
    assert hashes[4] != hashes[1]
    errors = {r["bronze_id"]: r["error_type"] for r in silver.classify_rejects(bronze).collect()}
    assert {k: v for k, v in errors.items() if v} == EXPECTED_ERRORS


def test_unicode_upper_and_spaces(spark):
    # made-up values with a no-break space and a sharp s
    df = spark.createDataFrame([(" x ", "straße")], "a string, b string")
    row = df.select(F.trim("a").alias("a"), F.upper("b").alias("b")).first()
    assert row["a"] == " x"
    assert row["b"] == "STRASSE"


def test_near_misses_are_refused(spark):
    times = ["1/5/2024 1:05PM", "2024-01-05\n", "20240105\n", "1/5/2024 1:05 PM\n", "1/5/2024 1:05 PM"]
    rows = spark.createDataFrame([(x,) for x in times], "v string")
    assert [r[0] is None for r in rows.select(parse_timestamp("v")).collect()] == [True, True, True, True, False]
    numbers = spark.createDataFrame([("5\n",), ("5",)], "v string")
    assert [r[0] for r in numbers.select(parse_int("v")).collect()] == [None, 5]


def test_census_rewrites_each_time_once(spark):
    # made-up times
    rows = spark.createDataFrame([("2024-01-05", "1/5/2024 1:05 PM"), ("2024-02-30", None)], "a string, b string")
    census = profiling.timestamp_census(rows, ["a", "b"])
    assert census._jdf.queryExecution().optimizedPlan().toString().count("regexp_replace") == 1
    assert {tuple(r) for r in census.collect()} == {("a", "iso_date", 1), ("a", "invalid", 1), ("b", "us_12h", 1), ("b", "blank", 1)}


def test_seconds_are_added_only_to_times_that_need_them(spark):
    times = spark.range(1).select(F.lit("2024-01-06 10:00:00").alias("v")).repartition(1).select(parse_timestamp("v").alias("ts"))
    plan = times._jdf.queryExecution().analyzed().toString()
    assert re.search(r"CASE WHEN endswith\(.*\) THEN .* ELSE timestampadd\(", plan, re.IGNORECASE)
