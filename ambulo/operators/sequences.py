"""Dense, ordered numbering of rows without a single-partition window over them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ambulo.session import checkpoint_root

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def number_rows(df: DataFrame, order_cols: Sequence[str], name: str, start: int = 0) -> DataFrame:
    """Add ``name`` = ``start`` + 1, 2, ... in the order of ``order_cols``.

    Rows are range-partitioned and sorted, then checkpointed so that both
    passes below see the same split even if an executor is lost. A row's number
    is the count of rows in earlier partitions (one row per partition is summed
    up for this) plus its position inside its own partition.
    """
    checkpoint_root(df.sparkSession)
    order = [F.col(c) for c in order_cols]
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("__mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    placed = ranged.withColumn("__part", F.shiftright("__mid", _POSITION_BITS)).withColumn(
        "__pos", F.col("__mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    )
    counts = placed.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    return (
        placed.join(offsets, "__part")
        .withColumn(name, (F.lit(start) + F.col("__offset") + F.col("__pos") + 1).cast("bigint"))
        .drop("__mid", "__part", "__pos", "__offset")
    )
