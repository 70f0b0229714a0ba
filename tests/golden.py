"""Hand-built encounter lines covering the cleaning, validation and twin rules.

All values are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime

import pandas as pd

from ambulo import spec

BASE = (
    "2024-01-06,Lake,Falls,Head,Pain,Injury,Admitted,Discharged,Y,N,N,Hospital,Fire,911,Paramedic,5,20,"
    "2024-01-06 23:40:00,2024-01-06 23:45:00,2024-01-06 23:47:00,2024-01-06 23:55:00,2024-01-07 00:15:00"
).split(",")

# Cells replaced per row, by 1-based column number in file order.
EDITS = [
    {},
    {},
    {2: "  lake "},
    {9: "yes"},
    {1: ""},
    {1: "2024-02-30", 2: ""},
    {2: "   ", 9: "maybe"},
    {9: "X"},
    {10: "2", 11: "?"},
    {11: "N/A"},
    {9: "", 10: "", 11: ""},
    {16: "12.5", 17: "-3", 21: "soon"},
    {3: "", 4: ""},
    {4: ""},
    {2: "Unknown"},
    {7: "Discharged", 8: ""},
    {1: "2024-01-07 23:59:59.7", 10: "t"},
    {1: "1/6/2024 1:05 PM"},
]

EXPECTED_ERRORS = {
    5: "INVALID_INCIDENT_DT",
    6: "INVALID_INCIDENT_DT",
    7: "MISSING_COUNTY",
    8: "INVALID_INJURY_FLG",
    9: "INVALID_NALOXONE_FLG",
    10: "INVALID_MED_GIVEN_FLG",
}

ROW1_HASH = "8A84212272BAD3FFE0C5D10DDAF862E34542DE3085B7A602A318D40B8EE7D6CD"


def golden_rows(run_id: str = "run-1", first_id: int = 1) -> pd.DataFrame:
    records = []
    for i, edit in enumerate(EDITS, start=1):
        values = list(BASE)
        for col, value in edit.items():
            values[col - 1] = value
        rec = {
            "bronze_id": first_id + i - 1,
            "run_id": run_id,
            "file_name": "golden.csv",
            "load_utc": datetime(2024, 2, 1, 12, 0, 0),
            "source_row_num": i,
        }
        rec.update(dict(zip(spec.RAW_COLUMNS, values)))
        records.append(rec)
    return pd.DataFrame.from_records(records)


def golden_bronze(spark, run_id: str = "run-1", first_id: int = 1):
    from ambulo.sources.tables import SCHEMAS

    return spark.createDataFrame(golden_rows(run_id, first_id), SCHEMAS["ems_raw"])
