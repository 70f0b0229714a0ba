"""Connected components of a graph given by its links, by joins and grouped minima alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulo.llm.rows import stored


def _lowest(links: DataFrame) -> DataFrame:
    """The lowest neighbour of each node, stored so that the links of a node with many meet it in many tasks."""
    return stored(links.groupBy("a").agg(F.min("b").alias("low")), "lowest-neighbours")


def _hang(links: DataFrame, every: DataFrame) -> DataFrame:
    """Hang each larger neighbour of a node on the smallest node in reach of one link."""
    lowest = _lowest(every).select("a", F.least("a", "low").alias("low"))
    return links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is linked to over any number of links.

    ``links`` has two columns of one orderable type, in any direction, with
    repeats; links with a null end and links from a node to itself are left
    out, so nodes without another link have no row. Each round hangs larger
    neighbours and then smaller ones on the lowest node near them, until
    nothing changes. Rounds are stored, so a lost executor repeats one round.
    """
    a, b = (F.col(name) for name in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before = None
    while True:
        links = stored(links, "links")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select("b", "a"))
        larger = _hang(both.where("b > a"), both)
        larger = stored(larger, "larger-links")
        lowest = _lowest(larger)
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = smaller.union(lowest).distinct()
    return links.union(links.select("b", "b")).distinct().toDF("node", "component")
