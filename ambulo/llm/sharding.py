"""Consistent placement of rows on shards by a lookup table.

Each shard has its own order of preference over the slots of a table whose size
is prime. Shards take turns claiming their next free slot, so each gets the same
share, and adding or removing a shard moves few other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

#: Default table size: a prime, over a hundred times the largest planned number of shards.
SLOTS = 65_537


def slot_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The shard (its index) that holds each slot."""
    if len(set(shards)) != len(shards) or not 0 < len(shards) <= slots:
        raise ValueError("shards must be distinct, at least one and at most one per slot")
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    table, filled = np.full(slots, -1), 0
    at = [xxh64_intdigest(name, 1) % slots for name in shards]
    skip = [xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    while True:
        for shard in range(len(shards)):
            while table[at[shard]] >= 0:
                at[shard] = (at[shard] + skip[shard]) % slots
            table[at[shard]] = shard
            filled += 1
            if filled == slots:
                return table


def place_rows(rows: DataFrame, keys: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """The ``keys`` of each row with its ``slot`` and ``shard``.

    Rows with equal keys share a shard; null keys hash like any value. The
    broadcast table has ``slots`` rows, whatever the data.
    """
    table = [(slot, shards[shard]) for slot, shard in enumerate(slot_table(shards, slots).tolist())]
    lookup = rows.sparkSession.createDataFrame(table, "slot long, shard string")
    slot = F.pmod(F.xxhash64(*keys), F.lit(slots)).alias("slot")
    return rows.select(*keys, slot).join(F.broadcast(lookup), "slot").select(*keys, "slot", "shard")
