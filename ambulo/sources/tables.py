"""Explicit schemas for the warehouse's input tables, and a reader for them.

Schemas are always passed, never inferred: a table that drifts from its
contract fails at read time rather than deep inside a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ambulo import spec

_S, _L, _I, _TS = T.StringType(), T.LongType(), T.IntegerType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "ems_raw": _schema(
        ("bronze_id", _L), ("run_id", _S), ("file_name", _S), ("load_utc", _TS), ("source_row_num", _L),
        *[(c, _S) for c in spec.RAW_COLUMNS],
    ),
    "ems_landing": _schema(("file_name", _S), ("line_no", _L), ("line", _S)),
    "ems_deliveries": _schema(("night", _L), ("file_name", _S), ("line_no", _L), ("line", _S)),
    "run_audit_log": _schema(
        ("run_id", _S), ("file_name", _S), ("event_utc", _TS), ("status", _S), ("rows_bronze", _L), ("error_message", _S),
    ),
    "step_log": _schema(
        ("step_log_id", _L), ("run_id", _S), ("step_name", _S), ("event_utc", _TS), ("status", _S),
        ("rows_in", _L), ("rows_out", _L), ("rows_reject", _L), ("error_message", _S),
    ),
    "watermark_log": _schema(("pipeline_name", _S), ("last_bronze_id", _L), ("updated_utc", _TS)),
    "county_dim": _schema(("county_key", _I), ("county_name", _S), ("unknown_flag", _I)),
    "provider_dim": _schema(
        ("provider_key", _I), ("provider_type_structure", _S), ("provider_type_service", _S),
        ("provider_type_service_level", _S), ("effective_start", T.DateType()), ("effective_end", T.DateType()),
        ("is_current", T.BooleanType()), ("unknown_flag", _I),
    ),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table ``<folder>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))
