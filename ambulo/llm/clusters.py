"""Centroid clustering over a persistent matrix of dot products.

Every vector carries its exact dot products with all centroids. When centroids
move, only their changed components are multiplied and added to the products;
the nearest centroid then follows from the products and the centroids' norms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulo.llm.rows import StoredTable, stored
from ambulo.llm.vectors import SUMS, checked, digest, floor_means, matrix, products, sums_of, whole_vectors


def first_centroids(vectors: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:id`` (ties, as in repeated ids: the smallest vector)."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return np.array([row["vector"] for row in vectors.orderBy(drawn, "vector").limit(count).collect()], np.int64)


def _moved(state: DataFrame, before: np.ndarray, after: np.ndarray) -> DataFrame:
    """The rows with their products brought from the centroids ``before`` to those ``after``, and their nearest centroid."""
    width, changes = after.shape[1], after - before
    norms = (after * after).sum(axis=1)
    changed = [(i, np.flatnonzero(change)) for i, change in enumerate(changes) if change.any()]
    schema = "vec_id " + state.schema["vec_id"].dataType.simpleString() + ", vector array<long>, products array<long>, group int"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = checked(matrix(batch.column("vector"), width))
            if "products" in batch.schema.names:
                dots = matrix(batch.column("products"), len(after)).copy()
            else:
                dots = products(vectors, before)
            for i, at in changed:
                dots[:, i] += products(vectors[:, at], changes[i : i + 1, at])[:, 0]
            nearest = (norms - 2 * dots).argmin(axis=1)
            ends = pa.array(np.arange(0, dots.size + 1, len(after), dtype=np.int32))
            lists = pa.ListArray.from_arrays(ends, pa.array(dots.ravel()))
            columns = [batch.column("vec_id"), batch.column("vector"), lists, pa.array(nearest.astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "vector", "products", "group"])

    return state.mapInArrow(run, schema)


def cluster_vectors(
    rows: DataFrame,
    clusters: int = 40,
    rounds: int = 5,
    size: int = 64,
    scale: int = 256,
    seed: int = 2,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The cluster of each vector after ``rounds`` rounds of k-means in whole numbers.

    Components become floor(``scale`` * x). The first centroids are vectors
    drawn by a hash of their id. Each round assigns every vector to the nearest
    centroid (squared Euclidean distance; ties: the smaller number) and moves
    each centroid to the floor of its vectors' mean; one without vectors stays.
    Then vectors are assigned once more.

    One row per vector: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distance summed over its cluster and
    over all) and ``centroid_sha256`` (of its centroid's components, joined by
    commas). Vectors that are null, of another size than ``size``, or hold null
    or infinite components have no row; repeated rows count each; fewer vectors
    than ``clusters`` make as many clusters; an empty table gives no rows. A
    component beyond 2^27 after scaling is an error.

    The products of one round are stored in the shared checkpoint folder, so a
    lost executor repeats part of one round; those of the round before are
    deleted. The driver holds the centroids alone.
    """
    state = whole_vectors(rows, size, scale, id_column, vector_column)
    after = checked(first_centroids(state, clusters, seed)).reshape(-1, size)
    before, table = after, None
    for _ in range(rounds if len(after) else 0):
        moved = StoredTable(_moved(state, before, after), "products")
        if table:
            table.delete()
        table, state = moved, moved.rows
        sums = state.select("group", "vector").mapInArrow(lambda batches, k=len(after): sums_of(batches, k, size), SUMS)
        before, after = after, floor_means(sums, after)
        if (before == after).all():
            break  # nothing moves any more, so every later round is the same
    found = stored(_distances(_moved(state, before, after), after), "clusters")
    if table:
        table.delete()
    totals = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    described = [(i, total, sum(totals.values()), digest(after[i])) for i, total in totals.items()]
    clusters_seen = rows.sparkSession.createDataFrame(described, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters_seen), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def _distances(state: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` to its centroid, from the products."""
    norms = F.array(*[F.lit(int(n)) for n in (centroids * centroids).sum(axis=1)])
    own = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    distance = own - 2 * F.col("products")[F.col("group")] + norms[F.col("group")]
    return state.select("vec_id", F.col("group").alias("cluster"), distance.cast("long").alias("distance"))
