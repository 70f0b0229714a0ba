"""Shared inputs of the jobs: the input tables and silver derived from bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ambulo.operators import silver as silver_ops
from ambulo.session import use_utc
from ambulo.sources.tables import read_table


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, name)


def bronze(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "ems_raw")


def silver(spark: SparkSession, folder: str, twins: str = "run") -> DataFrame:
    """The silver clean table as a full refresh of all bronze rows builds it."""
    return silver_ops.silver_full(bronze(spark, folder), twins=twins)


def incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Silver without its milestone times, which most reports do not read and which take longest to parse."""
    return silver_ops.silver_full(bronze(spark, folder), times={"incident_dt": "incident_dttm"})


def typed_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row typed and classified (valid and rejected)."""
    return silver_ops.standardize(bronze(spark, folder))
