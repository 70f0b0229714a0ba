"""Vector clustering and compression against plain whole-number versions of both."""

import hashlib
import math

import numpy as np
import pytest

from ambulo.llm import clusters, codes
from ambulo.llm.vectors import products

SCHEMA = "vec_id long, embedding array<float>, label int, code string, group int, cluster int"


def _rows(spark, vectors, repeats=1):
    """Rows with clashing extra columns; labels repeat and are partly null."""
    rows = [(i, v, None if i % 5 == 0 else i % 3, "x", 7, 9) for i, v in vectors]
    return spark.createDataFrame(rows * repeats, SCHEMA).repartition(3)


def _vectors(count, size, seed=0):
    rng = np.random.default_rng(seed)
    whole = rng.normal(size=(count, size)).astype(np.float32) + rng.integers(0, 4, size=(count, 1)).astype(np.float32)
    whole[1] = whole[0]  # a tie
    return [(i * 3, row.tolist()) for i, row in enumerate(whole)]


ODD = [(1000, None), (1003, []), (1004, [1.0]), (1006, [None] * 8), (1009, [math.nan] * 8), (1012, [math.inf] + [0.0] * 7)]


def _kept(vectors, size, scale):
    good = [(i, v) for i, v in vectors if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    return [(i, [math.floor(scale * x) for x in v]) for i, v in good]


def _distance(a, b):
    return sum((x - y) ** 2 for x, y in zip(a, b))


def _nearest(vector, entries):
    return min(range(len(entries)), key=lambda i: (_distance(vector, entries[i]), i))


def _means(vectors, groups, before):
    after = []
    for i, old in enumerate(before):
        own = [v for v, g in zip(vectors, groups) if g == i]
        after.append([sum(x) // len(own) for x in zip(*own)] if own else old)
    return after


def _sha(numbers):
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


@pytest.mark.parametrize("repeats", [1, 2])
def test_clusters_equal_plain_rounds(spark, repeats):
    vectors = _vectors(90, 8) + ODD
    kept = _kept(vectors, 8, 256) * repeats
    centroids = [v for _, v in sorted(kept, key=lambda x: hashlib.sha256(f"2:{x[0]}".encode()).hexdigest())[:7]]
    for _ in range(4):
        centroids = _means([v for _, v in kept], [_nearest(v, centroids) for _, v in kept], centroids)
    own = [(i, c := _nearest(v, centroids), _distance(v, centroids[c])) for i, v in kept]
    total = sum(d for *_, d in own)
    want = sorted((i, c, d, sum(e for _, o, e in own if o == c), total, _sha(centroids[c])) for i, c, d in own)
    got = clusters.cluster_vectors(_rows(spark, vectors, repeats), clusters=7, rounds=4, size=8)
    assert sorted(map(tuple, got.collect())) == want


@pytest.mark.parametrize("repeats", [1, 2])
def test_codes_equal_plain_search(spark, repeats):
    vectors = _vectors(90, 8, seed=1) + ODD
    kept = _kept(vectors, 8, 1024) * repeats
    start = [v for _, v in sorted(kept)[:20]]
    cut = lambda v: [v[:4], v[4:]]
    books = [[cut(v)[p] for v in start] for p in range(2)]
    for _ in range(3):
        books = [_means([cut(v)[p] for _, v in kept], [_nearest(cut(v)[p], book) for _, v in kept], book) for p, book in enumerate(books)]
    label = {i: None if i % 5 == 0 else i % 3 for i, _ in kept}
    own = []
    for i, v in kept:
        index = [_nearest(part, book) for part, book in zip(cut(v), books)]
        own.append((i, bytes(index).hex(), sum(_distance(part, book[k]) for part, book, k in zip(cut(v), books, index))))
    digest = _sha([x for book in books for entry in book for x in entry])
    want = sorted((i, c, e, sum(f for j, _, f in own if label[j] == label[i]), digest) for i, c, e in own)
    got = codes.compress_vectors(_rows(spark, vectors, repeats), parts=2, entries=20, rounds=3, size=8)
    assert sorted(map(tuple, got.collect())) == want


def test_equal_average_search_is_exact():
    rng = np.random.default_rng(5)
    for spread in (3, 1000, 1 << 26):
        parts = rng.integers(-spread, spread, size=(700, 16))
        entries = np.concatenate([rng.integers(-spread, spread, size=(190, 16)), parts[:10], parts[:10]])
        distances = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        found, distance = codes.Codebook(entries).nearest(parts)
        assert (found == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_products_are_exact_beyond_floats():
    a = np.array([[(1 << 27) - 1, 1 << 27, 3]])
    assert products(a, a)[0, 0] == sum(int(x) ** 2 for x in a[0])


def test_few_or_no_vectors(spark):
    none = _rows(spark, ODD)
    assert clusters.cluster_vectors(none, size=8).count() == 0
    assert codes.compress_vectors(none, size=8).count() == 0
    two = _rows(spark, [(1, [0.5] * 8), (2, [-0.5] * 8)])
    assert {r["distance"] for r in clusters.cluster_vectors(two, size=8).collect()} == {0}
    assert {(r["code"], r["error"]) for r in codes.compress_vectors(two, size=8).collect()} == {("00000000", 0), ("01010101", 0)}


def test_too_large_components_are_refused(spark):
    with pytest.raises(ValueError, match="not supported"):
        clusters.cluster_vectors(_rows(spark, [(1, [1e20] * 8)]), size=8)
