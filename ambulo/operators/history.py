"""Type-2 history and as-of lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ambulo.functions.text import match_key
from ambulo.operators.dimensions import OPEN_END, OPEN_START
from ambulo.session import checkpoint_root


def scd2_versions(
    rows: DataFrame,
    key_cols: Sequence[str],
    tracked: str,
    time_col: str,
    tie_col: str,
    date_col: str,
) -> DataFrame:
    """Type-2 versions of ``tracked`` per key, from rows ordered by time.

    A version starts at each row whose tracked value (upper-cased) differs
    from the previous row's. Rows with a NULL tracked value are ignored.
    Versions run from their start row's date (the first from 1900-01-01) to
    the next version's start date (the last to 9999-12-31, current).

    The change test is a ``lag`` inside (key, day) slices plus one ``lag``
    over per-day first/last summaries, and the next version's start is a
    ``lead`` inside the slice or over the days holding a start, so no window
    ever holds a whole key's rows: a key holding a third of all rows is split
    by day. The narrow rows are checkpointed, as several passes read them.
    """
    checkpoint_root(rows.sparkSession)
    keys = [f"__key{i}" for i in range(len(key_cols))]
    base = rows.filter(F.col(tracked).isNotNull()).select(
        *[match_key(c).alias(k) for c, k in zip(key_cols, keys)],
        *[F.col(c) for c in key_cols],
        F.upper(tracked).alias("__level"),
        F.col(tracked),
        F.col(time_col).alias("__t"),
        F.col(tie_col).alias("__id"),
        F.col(date_col).alias("__d"),
    ).checkpoint(eager=True)
    slice_w = Window.partitionBy(*keys, "__d").orderBy("__t", "__id")
    with_prev = base.withColumn("__prev", F.lag("__level").over(slice_w))
    inner_starts = with_prev.filter(F.col("__prev").isNotNull() & (F.col("__prev") != F.col("__level")))
    days = base.groupBy(*keys, "__d").agg(
        F.min(F.struct("__t", "__id")).alias("__first"), F.max_by("__level", F.struct("__t", "__id")).alias("__last")
    )
    day_w = Window.partitionBy(*keys).orderBy("__d")
    day_starts = (
        days.withColumn("__prev_day", F.lag("__last").over(day_w))
        .withColumn("__is_first", F.row_number().over(day_w) == 1)
        .select(*keys, "__d", F.col("__first.__t").alias("__t"), F.col("__first.__id").alias("__id"), "__prev_day", "__is_first")
    )
    first_rows = with_prev.join(day_starts, [*keys, "__d", "__t", "__id"]).filter(
        F.col("__is_first") | (F.col("__prev_day") != F.col("__level"))
    )
    cols = [*keys, *key_cols, tracked, "__t", "__id", "__d"]
    starts = inner_starts.select(*cols).unionByName(first_rows.select(*cols))
    # next version start: inside the (key, day) slice, else the next day holding a start
    in_day = Window.partitionBy(*keys, "__d").orderBy("__t", "__id")
    starts = starts.withColumn("__next_here", F.lead("__d").over(in_day)).withColumn("__i", F.row_number().over(in_day))
    start_days = starts.select(*keys, "__d").distinct()
    per_key = Window.partitionBy(*keys).orderBy("__d")
    start_days = start_days.withColumn("__next_day", F.lead("__d").over(per_key)).withColumn(
        "__first_day", F.row_number().over(per_key) == 1
    )
    versions = starts.join(start_days, [*keys, "__d"]).withColumn("__next", F.coalesce("__next_here", "__next_day"))
    first = F.col("__first_day") & (F.col("__i") == 1)
    return versions.select(
        *key_cols,
        tracked,
        F.when(first, F.lit(OPEN_START).cast("date")).otherwise(F.col("__d")).alias("effective_start"),
        F.coalesce(F.col("__next"), F.lit(OPEN_END).cast("date")).alias("effective_end"),
        F.col("__next").isNull().alias("is_current"),
    )


def asof_lookup(
    facts: DataFrame,
    versions: DataFrame,
    attrs: Sequence[str],
    key: str,
    date_col: str,
    id_col: str,
    fallback: int,
) -> DataFrame:
    """The version in effect on each row's date (start <= date < end).

    An equi-join on the upper-cased attributes (NULL matches NULL) narrows the
    candidates to one member's versions, a few rows each, and the date range is
    part of the join, so a row without a version stays and gets ``fallback``.
    The highest matching key wins.
    """
    mk = [f"__a{i}" for i in range(len(attrs))]
    v = versions.select(*[match_key(a).alias(m) for a, m in zip(attrs, mk)], F.col(key).alias("__key"), "effective_start", "effective_end")
    probe = facts.select(id_col, F.col(date_col).alias("__on"), *[match_key(a).alias(f"{m}f") for a, m in zip(attrs, mk)])
    same = [F.col(f"{m}f") == F.col(m) for m in mk]
    joined = probe.join(v, [*same, F.col("effective_start") <= F.col("__on"), F.col("__on") < F.col("effective_end")], "left")
    return joined.groupBy(id_col).agg(F.coalesce(F.max("__key"), F.lit(fallback)).cast("int").alias(key))


def apply_scd2(
    dim: DataFrame,
    changes: DataFrame,
    key: str,
    natural_key: Sequence[str],
    tracked: Sequence[str],
    as_of: str,
) -> DataFrame:
    """Apply attribute changes to a type-2 dimension as of a date.

    ``changes`` holds the natural key and tracked attributes of members as
    they are on ``as_of``. A current member whose tracked attributes differ
    (case-insensitively, NULL equal to NULL) is expired (effective_end =
    as_of, no longer current) and a new current version is added from as_of
    to 9999-12-31 with the next key; unseen natural keys become new members.
    Unchanged members and history rows are kept as they are.
    """
    from ambulo.operators.dimensions import assign_keys

    nk = [f"__n{i}" for i in range(len(natural_key))]
    tk = [f"__t{i}" for i in range(len(tracked))]
    cur = dim.filter(F.col("is_current")).select(
        key, *[match_key(c).alias(n) for c, n in zip(natural_key, nk)], *[match_key(c).alias(t) for c, t in zip(tracked, tk)]
    )
    chg = changes.select(
        *natural_key, *tracked, *[match_key(c).alias(n) for c, n in zip(natural_key, nk)], *[match_key(c).alias(t) for c, t in zip(tracked, tk)]
    ).dropDuplicates(nk)
    joined = chg.join(cur.withColumnRenamed(key, "__old").select("__old", *nk, *[F.col(t).alias(f"{t}_old") for t in tk]), nk, "left")
    differs = F.lit(False)
    for t in tk:
        differs = differs | (F.col(t) != F.col(f"{t}_old"))
    moved = joined.filter(F.col("__old").isNull() | differs)
    expired_keys = moved.filter(F.col("__old").isNotNull()).select(F.col("__old").alias(key))
    day = F.lit(as_of).cast("date")
    expired = dim.join(expired_keys.withColumn("__x", F.lit(True)), key, "left").select(
        *[
            F.when(F.col("__x"), day).otherwise(F.col(c)).alias(c) if c == "effective_end"
            else F.when(F.col("__x"), F.lit(False)).otherwise(F.col(c)).alias(c) if c == "is_current"
            else F.col(c)
            for c in dim.columns
        ]
    )
    new = assign_keys(moved.select(*natural_key, *tracked, *nk), dim, key, nk)
    additions = new.select(
        key, *natural_key, *tracked, day.alias("effective_start"), F.lit(OPEN_END).cast("date").alias("effective_end"),
        F.lit(True).alias("is_current"), *([F.lit(0).alias("unknown_flag")] if "unknown_flag" in dim.columns else []),
    )
    return expired.unionByName(additions.select(*dim.columns))
