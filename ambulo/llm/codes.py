"""Compression of vectors to short codes, by a codebook for each part of a vector.

The nearest entry of a codebook is found by equal averages: entries are sorted
by the sum of their components, and the search goes outward from the sum of the
part that is coded. By the Cauchy-Schwarz inequality a squared distance is at
least the squared gap between the sums over the number of components, so the
search ends once that passes the best distance found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulo.llm.rows import stored
from ambulo.llm.vectors import SUMS, GroupSums, checked, digest, floor_means, matrix, products, whole_vectors

#: Parts searched together; they are neighbours by their sums, so they need the same entries.
TOGETHER = 256
#: Entries compared at a time on each side.
STEP = 16


class Codebook:
    """Entries sorted by the sum of their components."""

    def __init__(self, entries: np.ndarray):
        sums = entries.sum(axis=1)
        self.index = np.argsort(sums, kind="stable")
        self.entries, self.sums = entries[self.index], sums[self.index]
        self.norms = (self.entries * self.entries).sum(axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each part the index of its nearest entry (ties: the lowest) and their squared distance."""
        found, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)
        sums, norms = parts.sum(axis=1), (parts * parts).sum(axis=1)
        order = np.argsort(sums)
        for at in range(0, len(parts), TOGETHER):
            rows = order[at : at + TOGETHER]
            found[rows], distance[rows] = self._search(parts[rows], sums[rows], norms[rows])
        return found, distance

    def _search(self, parts: np.ndarray, sums: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        size, last = parts.shape[1], len(self.sums)
        best, found = np.full(len(parts), np.iinfo(np.int64).max), np.full(len(parts), last)

        def compare(low: int, high: int) -> None:
            distances = norms[:, None] - 2 * products(parts, self.entries[low:high]) + self.norms[low:high]
            least = distances.min(axis=1)
            index = np.where(distances == least[:, None], self.index[low:high], last).min(axis=1)
            better = (least < best) | ((least == best) & (index < found))
            best[better], found[better] = least[better], index[better]

        def within(entry: int) -> bool:
            """Whether an entry's sum lets it be nearest to any of the parts."""
            gap = np.abs(sums - self.sums[entry])
            return bool((gap.astype(np.float64) ** 2 / size <= best * (1 + 1e-9)).any())

        low, high = np.searchsorted(self.sums, [sums[0], sums[-1]])
        low, high = max(0, int(low) - 1), min(last, int(high) + 1)
        compare(low, high)
        while True:
            left, right = low > 0 and within(low - 1), high < last and within(high)
            if left:
                compare(max(0, low - STEP), low)
                low = max(0, low - STEP)
            if right:
                compare(high, min(last, high + STEP))
                high = min(last, high + STEP)
            if not (left or right):
                return found, best


def _coded(vectors: np.ndarray, books: list[Codebook]) -> tuple[np.ndarray, np.ndarray]:
    """The entry of each part of each vector, and the squared distances summed over a vector's parts."""
    found = [book.nearest(part) for book, part in zip(books, np.split(checked(vectors), len(books), axis=1))]
    return np.stack([index for index, _ in found], axis=1), sum(distance for _, distance in found)


def compress_vectors(
    rows: DataFrame,
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    size: int = 64,
    scale: int = 1024,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """A code of one byte per part for each vector, with codebooks fitted to all vectors.

    Components become floor(``scale`` * x), and vectors are cut into ``parts``
    equal parts. Each part's codebook starts as that part of the vectors with
    the smallest ids. Each round gives every part its nearest entry (squared
    Euclidean distance; ties: the lower index) and moves each entry to the floor
    of its parts' mean; unused ones stay. Then parts are coded once more.

    One row per vector: ``vec_id``, ``code`` (two hex digits per part),
    ``error`` (squared distances summed over its parts), ``label_error`` (errors
    summed over equal labels, nulls together) and ``codebooks_sha256`` (of all
    components by part, entry and position, joined by commas). Vectors that are
    null, of another size than ``size``, or hold null or infinite components
    have no row; repeated rows count each; fewer vectors than ``entries`` make
    shorter codebooks; an empty table gives no rows. A component beyond 2^27
    after scaling is an error.

    The driver holds the codebooks alone.
    """
    if size % parts or not 0 < entries <= 256:
        raise ValueError("parts must divide the size, and a codebook holds 1 to 256 entries")
    vectors = stored(whole_vectors(rows, size, scale, id_column, vector_column, label_column), "vectors")
    width = size // parts
    start = np.array([row["vector"] for row in vectors.orderBy("vec_id", "vector").limit(entries).collect()], np.int64)
    # all codebooks below one another: entry e of part p is row p * count + e
    count = len(start)
    books = np.concatenate(np.split(checked(start).reshape(-1, size), parts, axis=1))

    for _ in range(rounds if count else 0):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            found, sorted_books = GroupSums(len(books), width), [Codebook(book) for book in np.split(books, parts)]
            for batch in batches:
                whole = matrix(batch.column("vector"), size)
                groups = _coded(whole, sorted_books)[0] + np.arange(parts) * count
                found.add(groups.ravel(), whole.reshape(-1, width))
            yield found.rows()

        moved = floor_means(vectors.select("vector").mapInArrow(sums, SUMS), books)
        if (moved == books).all():
            break  # nothing moves any more, so every later round is the same
        books = moved

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_books = [Codebook(book) for book in np.split(books, parts)]
        for batch in batches:
            index, error = _coded(matrix(batch.column("vector"), size), sorted_books)
            texts = [x.tobytes().hex() for x in index.astype(np.uint8)]
            columns = [batch.column("vec_id"), batch.column("other0"), pa.array(texts, pa.string()), pa.array(error, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    kinds = {name: vectors.schema[name].dataType.simpleString() for name in ("vec_id", "other0")}
    coded = vectors.mapInArrow(code, f"vec_id {kinds['vec_id']}, label {kinds['other0']}, code string, error long")
    coded = stored(coded, "codes")
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest(books)).alias("codebooks_sha256")
    )
