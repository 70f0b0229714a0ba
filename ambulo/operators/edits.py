"""Edit pairs between records and the chains they form."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulo.functions.hashing import normalized_values
from ambulo.operators.silver import rows_with_ids
from ambulo.session import checkpoint_root, stored


def _salted(cols: Sequence[str]) -> list[Column]:
    """One 64-bit hash per normalised value, salted with its position."""
    return [F.xxhash64(F.lit(i), v) for i, v in enumerate(normalized_values(cols))]


def half_digests(cols: Sequence[str]) -> Column:
    """Digests ``even`` and ``odd`` of a row's normalised values: the XOR of their
    salted hashes over every other column. Together they tell contents apart."""
    hashes = _salted(cols)
    return F.struct(reduce(Column.bitwiseXOR, hashes[0::2]).alias("even"), reduce(Column.bitwiseXOR, hashes[1::2], F.lit(0).cast("bigint")).alias("odd"))


def edit_pairs(rows: DataFrame, cols: Sequence[str], id_col: str = "silver_id", halves: DataFrame | None = None) -> DataFrame:
    """Pairs of rows whose normalised values differ in exactly one column.

    Such rows agree in all even or in all odd columns. So two digests per row
    first find the few rows that share one half with another content; only
    their values are looked up, where they lie. For each column of the half
    that may differ, contents sharing a digest of all *other* columns (a
    leave-one-out key: that half's digest with the value's hash taken out) and
    differing in that column are an edit pair. Identical copies are collapsed to
    one content. Most keys have two contents, which the aggregate that counts
    them names at once; only those with more are joined. Each pair of contents
    is formed once and expanded to ids only then.

    ``halves`` may give the ids of the rows to compare with their
    :func:`half_digests` (a column ``halves``); by default, all ``rows`` are.
    """
    cols = list(cols)
    given = halves if halves is not None else rows.withColumn("halves", half_digests(cols))
    digests = stored(given.select(F.col(id_col).alias("row_id"), "halves.even", "halves.odd"), "digests")
    shared = {}
    for half, other in OTHER_HALF.items():
        several = digests.groupBy(half).agg(F.min(other).alias("least"), F.max(other).alias("most")).where("least != most").select(half)
        shared[half] = stored(digests.join(several, half, "left_semi").select("row_id", "even", "odd"), "alike")

    keyed = stored(reduce(DataFrame.unionByName, [_other_values(rows, cols, id_col, half, alike) for half, alike in shared.items()]), "values")
    keys = keyed.select("shared", "own", F.explode("others").alias("key")).select("shared", "own", "key.*")
    counted = keys.groupBy("col", "shared", "rest").agg(F.count(F.lit(1)).alias("n"), F.min("own").alias("a"), F.max("own").alias("b"))
    counted = stored(counted.where("a != b"), "keys")
    more = keys.join(counted.where("n > 2").select("col", "shared", "rest"), ["col", "shared", "rest"], "left_semi")
    joined = more.withColumnRenamed("own", "a").join(more.withColumnRenamed("own", "b"), ["col", "shared", "rest"]).where("a < b")
    pairs = counted.where("n = 2").select("col", "shared", "a", "b").unionByName(joined.select("col", "shared", "a", "b"))
    # an odd column's key holds the even half, and the other way round
    content = lambda own: F.when(F.col("col") % 2 == 1, F.struct(F.col("shared").alias("even"), F.col(own).alias("odd"))).otherwise(
        F.struct(F.col(own).alias("even"), F.col("shared").alias("odd"))
    )
    pairs = pairs.select("col", content("a").alias("a"), content("b").alias("b"))
    ids = reduce(DataFrame.unionByName, shared.values()).distinct().select("row_id", F.struct("even", "odd").alias("content"))
    pairs = pairs.join(ids.select(F.col("row_id").alias("a_id"), F.col("content").alias("a")), "a").join(
        ids.select(F.col("row_id").alias("b_id"), F.col("content").alias("b")), "b"
    )
    names = F.array(*[F.lit(c) for c in cols])
    return pairs.select(
        F.greatest("a_id", "b_id").alias(id_col), F.least("a_id", "b_id").alias("earlier_" + id_col), F.get(names, F.col("col")).alias("changed_column")
    )


OTHER_HALF = {"even": "odd", "odd": "even"}


def _other_values(rows: DataFrame, cols: Sequence[str], id_col: str, half: str, alike: DataFrame) -> DataFrame:
    """Leave-one-out digests of the contents in ``alike``, which share ``half`` with others, over the columns of the other half.

    One row per content: the ``shared`` half, its ``own`` other half, and in
    ``others`` that half's digest without each of its columns in turn.
    """
    chosen = alike.groupBy("even", "odd").agg(F.min("row_id").alias(id_col))  # one row of each content stands for its copies
    own = OTHER_HALF[half]
    first = 1 if half == "even" else 0
    found = rows_with_ids(rows, chosen.select(id_col), id_col)
    found = found.select(F.array(*_salted(cols)).alias("hashes"), half_digests(cols).alias("halves"))
    rest = [F.struct(F.lit(i).alias("col"), F.col(f"halves.{own}").bitwiseXOR(F.get("hashes", F.lit(i))).alias("rest")) for i in range(first, len(cols), 2)]
    others = F.array(*rest) if rest else F.array().cast("array<struct<col:int,rest:bigint>>")
    return found.select(F.col(f"halves.{half}").alias("shared"), F.col(f"halves.{own}").alias("own"), others.alias("others"))


def connected_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Label each vertex with the smallest vertex id of its connected component.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) over an edge DataFrame; each
    round is a few joins and aggregates, and the edge set is checkpointed
    every round so lineage stays short. Ends when a round changes nothing,
    which the number of edges and two sums of their hashes tell without
    moving them, after O(log^2 n) rounds.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter(F.col("u") != F.col("v"))
    e = e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct().checkpoint(eager=True)
    edge = lambda salt: F.sum(F.xxhash64(F.lit(salt), "u", "v").cast("decimal(38,0)"))
    state = lambda edges: tuple(edges.agg(F.count(F.lit(1)), edge(0), edge(1)).first())
    before = state(e)
    while True:
        # large star: connect every neighbour larger than u to u's smallest neighbour
        both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).filter(F.col("u") != F.col("v")).distinct()
        # small star: connect u and its smaller neighbours to the smallest of them
        rev = large.select(F.col("v").alias("u"), F.col("u").alias("v"))
        m2 = rev.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        small = rev.join(m2, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        small = small.unionByName(m2.select(F.col("u").alias("a"), F.col("m").alias("b")))
        nxt = small.select(F.least("a", "b").alias("u"), F.greatest("a", "b").alias("v")).filter(F.col("u") != F.col("v")).distinct()
        nxt = nxt.checkpoint(eager=True)
        e, last, before = nxt, before, state(nxt)
        if before == last:
            break
    # at the fixed point every edge is (root, member)
    members = e.select(F.col("v").alias("vertex"), F.col("u").alias("component_id"))
    roots = e.select(F.col("u").alias("vertex"), F.col("u").alias("component_id"))
    return members.unionByName(roots).groupBy("vertex").agg(F.min("component_id").alias("component_id"))
