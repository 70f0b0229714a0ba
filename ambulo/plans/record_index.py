"""Fingerprints of the records that a table holds, kept so that a load finds its records without moving the history."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulo.plans.files import child_folders


class RecordIndex:
    """A table of (fingerprint, run, row, load) below ``path``, bucketed by fingerprint.

    Lookups deal out only the records asked for; the history is read bucket by
    bucket where it lies. ``buckets`` is fixed when the index begins: choose it
    so that a bucket of the planned history is read by one task in good time.
    Entries are only added; a load that is repeated adds its entries again,
    which changes no answer.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark, self.path = spark, path
        begun = child_folders(spark, path)
        self.empty, self.buckets = not begun, int(begun[0].split("=")[1]) if begun else buckets
        self.location = f"{path}/buckets={self.buckets}"
        self.table = f"record_index_{hashlib.md5(self.location.encode()).hexdigest()}"

    def _create(self) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, run_id STRING, row_id BIGINT, load STRING) USING parquet "
            f"CLUSTERED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.location}'"
        )

    def append(self, rows: DataFrame, load: str, row_id: str) -> None:
        """Add the rows of a load, which have ``record_hash``, ``run_id`` and the column named by ``row_id``."""
        self._create()
        entries = rows.select(
            F.unhex("record_hash").alias("digest"), "run_id", F.col(row_id).cast("bigint").alias("row_id"), F.lit(str(load)).alias("load")
        )
        entries.repartition(self.buckets, "digest").write.insertInto(self.table)
        self.empty = False

    def find(self, hashes: DataFrame) -> DataFrame | None:
        """The entries of the records in ``hashes`` (a column ``record_hash``), or None while the index is empty.

        Columns: ``record_hash``, ``run_id``, ``row_id``, ``load``.
        """
        if self.empty:
            return None
        self._create()
        wanted = hashes.select(F.unhex("record_hash").alias("digest")).distinct().repartition(self.buckets, "digest")
        found = self.spark.table(self.table).join(wanted.hint("shuffle_hash"), "digest", "left_semi")
        return found.select(F.hex("digest").alias("record_hash"), "run_id", "row_id", "load")
