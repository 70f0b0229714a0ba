"""Near-duplicates by SimHash fingerprints of 64 bits.

Fingerprints within the distance agree in one of four 16-bit parts, and in one
of four parts of what remains, so all near ones meet in one of 16 groupings.
Inside a group a table of distances to fixed reference fingerprints discards
pairs: two fingerprints differ by no less than their distances to any reference
do. Survivors are verified. Only links that join new parts of a group leave it,
fewer than its members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField
from xxhash import xxh64_intdigest

from ambulo.llm.components import connected_components
from ambulo.llm.rows import map_texts, stored

#: Reference fingerprints of the distance table.
REFERENCES = np.random.default_rng(64).integers(0, 2**64, 16, dtype=np.uint64)
#: A group of more fingerprints is dealt out as pairs of blocks of about this size.
BLOCK = 2048
#: Largest distance for which the 16 groupings hold every pair.
MOST_BITS = 3


def fingerprint(text: str, words: int = 3) -> int:
    """Bit by bit what over half of the hashes of the text's word shingles have; 0 for a text without words."""
    parts = text.encode().lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    ends = list(accumulate(len(part) + 1 for part in parts))
    spans = zip([0, *ends], ends[words - 1 :] or ends[-1:])
    hashes = np.array([xxh64_intdigest(line[a : b - 1], 42) for a, b in spans], "<u8")
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a signed long) of each whole text; null counts as empty."""

    def make() -> Callable[[list[str]], tuple]:
        return lambda texts: ([fingerprint(text, words) for text in texts],)

    return map_texts(docs, make, [StructField("fingerprint", LongType())], id_column, text_column)


def groupings(bits: Column) -> list[Column]:
    """Keys of which two fingerprints share at least one if they differ in at most three bits."""
    keys = []
    for outer in range(4):
        part = F.shiftrightunsigned(bits, 16 * outer).bitwiseAND(0xFFFF)
        below = bits.bitwiseAND((1 << 16 * outer) - 1)
        above = F.shiftleft(F.shiftrightunsigned(bits, 16 * outer + 16), 16 * outer) if outer < 3 else F.lit(0)
        for inner in range(4):
            rest = F.shiftrightunsigned(above.bitwiseOR(below), 12 * inner).bitwiseAND(0xFFF)
            keys.append(F.shiftleft(part, 12).bitwiseOR(rest).bitwiseOR(F.lit((4 * outer + inner) << 28)))
    return keys


def joining_links(group: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within the distance that connect each group as all such links would; rows are sorted by group."""
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int16).T
    root, ends = np.arange(len(group)), ([], [])
    left, step = np.arange(len(group)), 1
    while True:
        left = left[: np.searchsorted(left, len(group) - step)]
        left = left[group[left] == group[left + step]]
        if not len(left):
            return prints[ends[0]], prints[ends[1]]
        near = left[root[left] != root[left + step]]
        for distances in table:
            near = near[np.abs(distances[near] - distances[near + step]) <= distance]
        near = near[np.bitwise_count(prints[near] ^ prints[near + step]) <= distance]
        for i in near.tolist():
            a, b = i, i + step
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                ends[0].append(i)
                ends[1].append(i + step)
        while len(near) and (root[root] != root).any():
            root = root[root]
        step += 1


def near_links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that connect what any number of near steps connects."""
    if distance > MOST_BITS:
        raise ValueError(f"at most {MOST_BITS} differing bits are supported")
    keyed = distinct.select("fingerprint", F.explode(F.array(*groupings(F.col("fingerprint")))).alias("key"))
    large = keyed.groupBy("key").count().where(F.col("count") > BLOCK)
    blocks = keyed.join(large, "key", "left").select(
        "fingerprint", "key", F.ceil(F.coalesce("count", F.lit(1)) / BLOCK).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("fingerprint"), "blocks").cast("int")
    blocks = blocks.select("fingerprint", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    group = F.xxhash64("key", F.least("own", "col"), F.greatest("own", "col"))
    dealt = blocks.select(group.alias("group"), "fingerprint").repartition("group").sortWithinPartitions("group")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.hstack([held, [column.to_numpy() for column in batch.columns]])
                cut = np.searchsorted(held[0], held[0][-1]) if held.shape[1] else 0
            else:
                cut = held.shape[1]
            ready, held = held[:, :cut], held[:, cut:]
            a, b = joining_links(ready[0], ready[1].view(np.uint64), distance)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, words: int = 3, distance: int = 3, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id among documents linked over near steps.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits. Texts without words share fingerprint 0 and are linked alike. Null
    ids take part but never name a component unless it has no other; repeated
    rows are answered each.
    """
    prints = stored(fingerprints(docs, words, id_column, text_column), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")), "distinct-fingerprints")
    linked = connected_components(near_links(distinct, distance))
    named = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = named.join(lowest, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
