"""Shared plumbing: one Arrow pass over document texts, stored results, row filters."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ambulo.session import fresh_dir

#: Texts handed to an operator at once; bounds a task's memory whatever the batch size.
TEXTS_AT_ONCE = 128


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[str]], tuple]],
    fields: Sequence[StructField],
    id_column: str = "doc_id",
    text_column: str = "text",
    bytes_at_once: int | None = None,
) -> DataFrame:
    """``doc_id`` and the columns that a function computes from each text.

    ``make()`` runs once per task and returns the function; that takes a list
    of texts (null texts arrive as empty ones) and returns the columns in the
    order of ``fields``. A first column named by None in place of the usual
    lists may give, for each output row, the index of its text, so that a text
    can make several rows. The lists have ``TEXTS_AT_ONCE`` texts, or about
    ``bytes_at_once`` bytes of text (one longer text comes alone). Other columns of ``docs`` are never read, so their
    names cannot clash.
    """
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    schema = StructType([rows.schema["doc_id"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, arrow = make(), to_arrow_schema(schema)
        for batch in batches:
            for part in _parts(batch, bytes_at_once):
                ids, columns = part.column(0), list(work(part.column(1).to_pylist()))
                if len(columns) > len(fields):
                    ids = ids.take(pa.array(columns.pop(0), pa.int64()))
                arrays = [ids.cast(arrow.field(0).type)]
                for column, field in zip(columns, list(arrow)[1:], strict=True):
                    arrays.append(column if isinstance(column, pa.Array) else pa.array(column, field.type))
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return rows.mapInArrow(run, schema)


def _parts(batch: pa.RecordBatch, size: int | None) -> Iterator[pa.RecordBatch]:
    """A batch of (id, text) cut by ``size`` bytes of text, or else by rows."""
    if size is None:
        steps = range(0, batch.num_rows, TEXTS_AT_ONCE)
    else:
        ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
        steps = np.unique(ends // size, return_index=True)[1].tolist()
    for start, end in zip(steps, [*steps[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def stored(rows: DataFrame, label: str, compression: str = "snappy") -> DataFrame:
    """The rows written once to the shared checkpoint folder and read back.

    Cuts the lineage, survives lost executors, and gives later joins true sizes.
    """
    return StoredTable(rows, label, compression).rows


class StoredTable:
    """Rows written to a new folder of the shared checkpoint folder, which can be deleted once they are used up."""

    def __init__(self, rows: DataFrame, label: str, compression: str = "snappy"):
        self.spark, self.path = rows.sparkSession, fresh_dir(rows.sparkSession, label)
        rows.write.parquet(self.path, compression=compression)
        self.rows = self.spark.read.schema(rows.schema).parquet(self.path)

    def delete(self) -> None:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def keep_rows(docs: DataFrame, keep: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose (id, text) is listed in ``keep``, each once.

    ``keep`` has the columns ``doc_id`` and ``text_key`` = xxhash64 of the
    text. Repeated rows with one id and one text count as one document.
    """
    listed = keep.select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    keyed = docs.withColumn("__row_id", F.col(id_column)).withColumn("__row_key", F.xxhash64(text_column))
    kept = keyed.join(
        listed, keyed["__row_id"].eqNullSafe(listed["__id"]) & (keyed["__row_key"] == listed["__key"]), "left_semi"
    )
    return kept.dropDuplicates(["__row_id", "__row_key"]).select(*docs.columns)
