"""Bronze jobs over delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ambulo.plans.inputs import table
from ambulo.sources import landing


def parse_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each delivered data line split into the 22 raw text fields."""
    return landing.parse_lines(table(spark, folder, "ems_landing"))


def delivery_contract_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file and raw column, values longer than the column's width."""
    return landing.width_violations(landing.parse_lines(table(spark, folder, "ems_landing")))
