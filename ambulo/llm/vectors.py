"""Whole-number vectors: kept rows, exact products, and exact means of groups."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest component that is handled; beyond it a squared distance may not fit 64 bits.
LARGEST = 1 << 27


def whole_vectors(
    rows: DataFrame, size: int, scale: int, id_column: str, vector_column: str, *others: str
) -> DataFrame:
    """``vec_id``, ``vector`` and the columns ``others``, renamed ``other0``, ...

    Each component x becomes the whole number floor(``scale`` * x). Rows whose
    vector is null, has another number of components than ``size``, or holds a
    component that is null or not finite are left out.
    """
    vector = F.col(vector_column)
    finite = lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < F.lit(float("inf")))
    kept = rows.where((F.size(vector) == size) & F.forall(vector, finite))
    return kept.select(
        F.col(id_column).alias("vec_id"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        *[F.col(name).alias(f"other{i}") for i, name in enumerate(others)],
    )


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """The rows of a list column, each of ``width`` whole numbers, as 64-bit integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, width)


def checked(vectors: np.ndarray) -> np.ndarray:
    """The same vectors, or an error for a component whose distances do not fit 64 bits."""
    if vectors.size and max(vectors.max(), -vectors.min()) > LARGEST:
        raise ValueError(f"vector components beyond {LARGEST} after scaling are not supported")
    return vectors


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact dot products of the rows of ``a`` and ``b``.

    Floating point is exact as long as no sum can pass 2^53, and far faster.
    """
    if not a.size or not b.size:
        return np.zeros((len(a), len(b)), np.int64)
    if a.shape[1] * float(np.abs(a).max()) * float(np.abs(b).max()) < 1 << 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class GroupSums:
    """Row counts and component sums of numbered groups, added up within a task."""

    def __init__(self, groups: int, width: int):
        self.counts, self.sums = np.zeros(groups, np.int64), np.zeros((groups, width), np.int64)

    def add(self, groups: np.ndarray, vectors: np.ndarray) -> None:
        self.counts += np.bincount(groups, minlength=len(self.counts))
        order = np.argsort(groups, kind="stable")
        found, first = np.unique(groups[order], return_index=True)
        if len(found):
            self.sums[found] += np.add.reduceat(vectors[order], first, axis=0)

    def rows(self) -> pa.RecordBatch:
        """One row for each group that has vectors; see ``SUMS``."""
        found = np.flatnonzero(self.counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(found.astype(np.int32)), pa.array(self.counts[found]), pa.array(self.sums[found].tolist(), pa.list_(pa.int64()))],
            names=["group", "count", "sums"],
        )


SUMS = "group int, count long, sums array<long>"


def floor_means(partial: DataFrame, before: np.ndarray) -> np.ndarray:
    """New centres from the tasks' ``SUMS``: the componentwise floor of each group's mean.

    Groups without vectors keep their row of ``before``. The driver gets one
    row per group, whatever the number of vectors.
    """
    width = before.shape[1]
    totals = partial.groupBy("group").agg(F.sum("count").alias("count"), *[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width)])
    after = before.copy()
    for row in totals.collect():
        after[row[0]] = [total // row[1] for total in row[2:]]
    return after


def sums_of(batches: Iterator[pa.RecordBatch], groups: int, width: int) -> Iterator[pa.RecordBatch]:
    """The ``SUMS`` of a task's rows, which have a ``group`` and a ``vector``."""
    sums = GroupSums(groups, width)
    for batch in batches:
        sums.add(batch.column("group").to_numpy(), matrix(batch.column("vector"), width))
    yield sums.rows()


def digest(numbers: np.ndarray) -> str:
    """SHA-256, in lower-case hex, of whole numbers in decimal joined by commas."""
    return hashlib.sha256(",".join(map(str, numbers.ravel().tolist())).encode()).hexdigest()
