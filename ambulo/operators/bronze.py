"""Bronze operators: lineage stamping, the delivery contract, load counting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ambulo import spec


def stamp_lineage(df: DataFrame, run_id: str | F.Column, load_time: datetime, file_col: str = "file_name") -> DataFrame:
    """Add the load's run id and load time (one value per load) next to the file name."""
    run = run_id if isinstance(run_id, F.Column) else F.lit(run_id)
    return df.withColumn("run_id", run).withColumn("load_utc", F.lit(load_time).cast("timestamp_ntz")).withColumn(
        file_col, F.regexp_extract(F.col(file_col), r"([^/\\\\]+)$", 1)
    )


def contract_violations(
    df: DataFrame,
    widths: dict[str, int] = spec.RAW_WIDTHS,
    required: Sequence[str] = (),
    group: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Per group and column: values over the width and NULLs in required columns.

    One pass over the rows (a stacked aggregate); an empty result means the
    group may load.
    """
    checks = [
        F.struct(F.lit(c).alias("column_name"), (F.length(c) > F.lit(w)).alias("too_long"), F.lit(False).alias("missing"), F.length(c).alias("len"))
        for c, w in widths.items()
    ] + [
        F.struct(F.lit(c).alias("column_name"), F.lit(False).alias("too_long"), F.col(c).isNull().alias("missing"), F.lit(None).cast("int").alias("len"))
        for c in required
    ]
    stacked = df.select(*group, F.explode(F.array(*checks)).alias("v"))
    per = stacked.groupBy(*group, "v.column_name").agg(
        F.count_if(F.col("v.too_long")).alias("violations"),
        F.count_if(F.col("v.missing")).alias("missing"),
        F.max("v.len").cast("int").alias("max_length"),
    )
    return per.filter((F.col("violations") > 0) | (F.col("missing") > 0))


def count_loaded(df: DataFrame, name: str = "rows_loaded") -> tuple[DataFrame, Observation]:
    """Count rows as they flow into a sink: read ``observation.get`` after the write."""
    observation = Observation(name)
    return df.observe(observation, F.count(F.lit(1)).alias("rows")), observation
