"""Exact deduplication against a persistent digest index.

The index is a table bucketed and sorted by digest. A batch is first reduced to
one candidate per digest; a sort-merge anti-join with the index finds the new
ones, which are appended. Hot groups of copies meet the index as one row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulo.llm.rows import stored
from ambulo.plans.files import child_folders


class DigestIndex:
    """Digests of the texts kept so far, below ``path`` in a shared store.

    ``buckets`` is fixed when the index is created (by default, the session's
    shuffle partitions); choose it so that a bucket of the index at its planned
    size fits a task.
    """

    def __init__(self, spark: SparkSession, path: str, id_type: str = "bigint", buckets: int | None = None):
        begun = [int(name.split("=")[1]) for name in child_folders(spark, path)]
        buckets = next(iter(begun), buckets) or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.spark, self.buckets, path = spark, buckets, f"{path}/buckets={buckets}"
        self.table = f"digest_index_{hashlib.md5(path.encode()).hexdigest()}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id {id_type}, batch STRING) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def entries(self) -> DataFrame:
        return self.spark.table(self.table).hint("merge")

    def append(self, entries: DataFrame) -> None:
        entries.select("digest", "keep_id", "batch").repartition(self.buckets, "digest").write.insertInto(self.table)


def deduplicate(
    docs: DataFrame, index: DigestIndex, batch: str, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Which row stays for each text of a batch, given all earlier batches.

    Texts are equal when identical without white space (space, tab, line
    breaks, vertical tab, form feed); a null text counts as empty. A text that
    an earlier batch holds keeps that batch's row. Else the row with the most
    characters stays, then the smallest id (null ids last), then the first of
    wholly repeated rows.

    One row per input row: ``doc_id``, ``keep_id``, ``group_size`` (rows of this
    batch with the text), ``kept``, ``digest`` (SHA-256) and ``text_key``
    (xxhash64 of the text). Repeating a batch under its name after a crash
    gives the same answer.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", ""), 256)).alias("digest"),
        F.length(text).alias("n_chars"),
        F.xxhash64(text_column).alias("text_key"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "digests")
    best = F.min(F.struct(-F.col("n_chars"), F.col("doc_id").isNull(), "doc_id", "row"))
    found = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
    found = stored(found.select("digest", "group_size", "best.doc_id", "best.row"), "distinct-digests")
    new = found.join(index.entries(), "digest", "left_anti")
    index.append(new.select("digest", F.col("doc_id").alias("keep_id"), F.lit(batch).alias("batch")))
    decided = found.join(index.entries(), "digest").select(
        "digest", "group_size", "keep_id", F.when(F.col("batch") == batch, F.col("row")).alias("keep_row")
    )
    decided = stored(decided, "decided-digests")  # in no order of its own, so that a text held by many rows meets it in many tasks
    return rows.join(decided, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.coalesce(F.col("row") == F.col("keep_row"), F.lit(False)).alias("kept"),
        "digest",
        "text_key",
    )
