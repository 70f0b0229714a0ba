import csv
import os
import random

import pytest
from pyspark.sql import functions as F

from ambulo import spec
from ambulo.plans.warehouse import Warehouse
from ambulo.plans import loads
from ambulo.session import fresh_dir


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_ingest_refuses_wide_file(spark):
    header = ",".join(c.upper() for c in spec.RAW_COLUMNS)
    good = ",".join(["2024-01-06", "Lake"] + [""] * 20)
    wide = ",".join(["2024-01-06", "L" * 101] + [""] * 20)
    lines = _lines(spark, [("a.csv", 1, header), ("a.csv", 2, good), ("a.csv", 3, good), ("b.csv", 1, header), ("b.csv", 2, wide)])
    wh = Warehouse(spark, fresh_dir(spark, "test-ingest"))
    landed = loads.ingest(wh, lines)
    rows = landed.orderBy("bronze_id").collect()
    assert [(r["file_name"], r["source_row_num"], r["bronze_id"]) for r in rows] == [("a.csv", 1, 1), ("a.csv", 2, 2)]
    assert rows[0]["incident_county"] == "Lake" and rows[0]["patient_arrived_destination_dt"] == ""
    audit = wh.read("run_audit_log")
    closed = {r["file_name"]: (r["status"], r["rows_bronze"]) for r in audit.filter("status != 'RUNNING'").collect()}
    assert closed == {"a.csv": ("SUCCESS", 2), "b.csv": ("FAILED", None)}
    again = loads.ingest(wh, lines)
    assert again.agg(F.min("bronze_id")).first()[0] == 3


def test_contract_and_lineage(spark):
    from datetime import datetime

    from ambulo.operators import bronze

    df = spark.createDataFrame([("/in/a.csv", "xx", None), ("/in/a.csv", "x", "y")], "file_name string, incident_dt string, incident_county string")
    found = bronze.contract_violations(df, {"incident_dt": 1}, required=["incident_county"]).collect()
    assert {(r["column_name"], r["violations"], r["missing"]) for r in found} == {("incident_dt", 1, 0), ("incident_county", 0, 1)}
    stamped = bronze.stamp_lineage(df, "run-9", datetime(2024, 1, 1)).first()
    assert (stamped["file_name"], stamped["run_id"]) == ("a.csv", "run-9")
    counted, obs = bronze.count_loaded(df)
    counted.write.format("noop").mode("overwrite").save()
    assert obs.get["rows"] == 2
