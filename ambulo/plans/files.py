"""Looking into folders of whatever store a path names."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    """The path and the file system that holds it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists."""
    found, store = _path(spark, path)
    return bool(store.exists(found))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder; none if it does not exist."""
    found, store = _path(spark, path)
    if not store.exists(found):
        return []
    return [s.getPath().getName() for s in store.listStatus(found) if s.isDirectory()]


def written_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in a folder whose files are written; one that a stopped job left without files is none."""
    found, store = _path(spark, f"{path}/*/part-*")
    return sorted({s.getPath().getParent().getName() for s in store.globStatus(found) or []})
