"""Session-level helpers: scratch locations and time zone."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is unset on a local master (tests, a laptop), a fresh
    temporary folder is created and registered; on a cluster an unset setting
    is an error, because machine-local folders are not shared by executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ambulo jobs")
        root = tempfile.mkdtemp(prefix="ambulo-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, label: str = "rows") -> DataFrame:
    """The same rows, computed once and kept as Parquet under the checkpoint root.

    For wide rows that several plans read: columns are compressed, and each plan
    reads only those it needs, where a checkpoint keeps and reads whole rows.
    """
    path = fresh_dir(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def use_utc(spark: SparkSession) -> None:
    """Audit times are UTC; event times carry no zone. Pin the session to UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
