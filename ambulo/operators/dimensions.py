"""Gold dimensions: seeding, key assignment, member loading and key lookup.

Dimensions are insert-only: existing members and keys never change. Matching
ignores case by default (values compared upper-cased, NULL as empty text, so
NULL matches NULL). A new member is shown with its spelling on the lowest
silver id, and new keys continue from the current maximum in match-key order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ambulo.functions.dates import day_of_week
from ambulo.functions.text import match_key
from ambulo.operators.sequences import number_rows

UNKNOWN = "UNKNOWN"
UNKNOWN_KEY = 1
OPEN_START = "1900-01-01"
OPEN_END = "9999-12-31"
DIGESTS = ("__d0", "__d1")


def _mk(i: int) -> str:
    return f"__k{i}"


def with_match_keys(df: DataFrame, cols: Sequence[str], case_sensitive: bool = False) -> DataFrame:
    return df.withColumns({_mk(i): match_key(c, case_sensitive) for i, c in enumerate(cols)})


def match_digests(cols: Sequence[str | Column], case_sensitive: bool = False) -> dict[str, Column]:
    """128 bits that stand for the match keys of ``cols``, in two columns: long texts need not move to meet their member."""
    keys = [match_key(c, case_sensitive) for c in cols]
    return {d: F.xxhash64(F.lit(salt), *keys) for salt, d in enumerate(DIGESTS)}


# ---------------------------------------------------------------- dates


def distinct_dates(df: DataFrame, ts_cols: Sequence[str]) -> DataFrame:
    """The set of non-NULL dates in any of ``ts_cols``, from one scan (one explode)."""
    dates = df.select(F.explode(F.array(*[F.to_date(c) for c in ts_cols])).alias("full_date"))
    return dates.filter(F.col("full_date").isNotNull()).distinct()


def date_rows(dates: DataFrame, iso_weekday: bool = False) -> DataFrame:
    """Calendar attributes for each date: yyyymmdd key, parts, English names, weekend flag."""
    d = F.col("full_date")
    dow = day_of_week(d, iso_weekday)
    return dates.select(
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
    )


def load_date_dim(df: DataFrame, ts_cols: Sequence[str], existing: DataFrame | None = None) -> DataFrame:
    """Date rows for dates seen in ``df`` that are not yet in ``existing``."""
    new = date_rows(distinct_dates(df, ts_cols))
    if existing is not None:
        new = new.join(existing.select("date_key"), "date_key", "left_anti")
    return new


# ------------------------------------------------------------- members


def unknown_row(spark, key: str, attributes: Sequence[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """The unknown member: key 1, every attribute UNKNOWN, unknown_flag 1."""
    cols = [F.lit(UNKNOWN_KEY).alias(key), *[F.lit(UNKNOWN).alias(a) for a in attributes]]
    cols += [v.alias(k) for k, v in (extra or {}).items()]
    cols.append(F.lit(1).alias("unknown_flag"))
    return spark.range(1).select(*cols)


def provider_defaults() -> dict[str, Column]:
    return {
        "effective_start": F.lit(OPEN_START).cast("date"),
        "effective_end": F.lit(OPEN_END).cast("date"),
        "is_current": F.lit(True),
    }


def seed_unknown(dim: DataFrame, key: str, attributes: Sequence[str], extra: dict[str, Column] | None = None) -> tuple[DataFrame, bool]:
    """Add the unknown member when no row has unknown_flag 1. Returns ``(dim, added)``."""
    has_unknown = dim.filter(F.col("unknown_flag") == 1).limit(1).count() > 0
    if has_unknown:
        return dim, False
    seed = unknown_row(dim.sparkSession, key, attributes, extra).select(*dim.columns)
    return dim.unionByName(seed), True


def unknown_keys(members: dict[str, DataFrame]) -> dict[str, int]:
    """By dimension name, the ``key`` of its unknown member (lowest, if several), found in one job.

    A dimension without an unknown member has no entry.
    """
    flagged = [m.filter(F.col("unknown_flag") == 1).select(F.lit(name).alias("name"), "key") for name, m in members.items()]
    if not flagged:
        return {}
    return {r["name"]: int(r["key"]) for r in reduce(DataFrame.unionByName, flagged).groupBy("name").agg(F.min("key").alias("key")).collect()}


def candidate_members(
    values: DataFrame,
    attributes: Sequence[str],
    order: Column,
    case_sensitive: bool = False,
) -> DataFrame:
    """Distinct attribute tuples (not all NULL) with the spelling on the lowest ``order``.

    ``values`` holds the attribute columns already named as in the dimension.
    A grouped ``min_by`` combines map-side, so a hot value costs one row per task.
    """
    not_all_null = None
    for a in attributes:
        cond = F.col(a).isNotNull()
        not_all_null = cond if not_all_null is None else (not_all_null | cond)
    keyed = with_match_keys(values.filter(not_all_null), attributes, case_sensitive)
    keys = [_mk(i) for i in range(len(attributes))]
    grouped = keyed.groupBy(*keys).agg(F.min_by(F.struct(*attributes), order).alias("__m"))
    return grouped.select(*keys, *[F.col(f"__m.{a}").alias(a) for a in attributes])


def assign_keys(new: DataFrame, existing: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Give new members integer keys after the existing maximum, in ``order_cols`` order."""
    top = existing.agg(F.max(key)).first()[0]
    start = int(top) if top is not None else 0
    numbered = number_rows(new, order_cols, "__key", start=start)
    return numbered.withColumn(key, F.col("__key").cast("int")).drop("__key")


def key_lookup(
    dim: DataFrame,
    key: str,
    attributes: Sequence[str],
    current_only: bool = False,
    case_sensitive: bool = False,
) -> DataFrame:
    """Digests of match keys -> member key; where several members match, the lower key wins."""
    live = dim.filter(F.col("is_current")) if current_only else dim
    return live.withColumns(match_digests(attributes, case_sensitive)).groupBy(*DIGESTS).agg(F.min(key).alias(key))


def lookup_key(
    facts: DataFrame,
    lookup: DataFrame,
    source_cols: Sequence[str],
    key: str,
    out: str,
    fallback: int,
    case_sensitive: bool = False,
) -> DataFrame:
    """Left equi-join of ``facts`` to a dimension's :func:`key_lookup`; a miss, or an
    all-NULL tuple, takes ``fallback`` (the unknown member's key).

    A member takes some twenty bytes of the lookup however long its texts are,
    so that lookups stay small enough to be broadcast; otherwise the join
    shuffles on the digests and skewed keys are split.
    """
    probe = facts.withColumns(match_digests(source_cols, case_sensitive))
    all_null = None
    for c in source_cols:
        cond = F.col(c).isNull()
        all_null = cond if all_null is None else (all_null & cond)
    joined = probe.join(lookup.withColumnRenamed(key, "__found"), list(DIGESTS), "left")
    return joined.withColumn(
        out, F.when(all_null, F.lit(fallback)).otherwise(F.coalesce(F.col("__found"), F.lit(fallback))).cast("int")
    ).drop(*DIGESTS, "__found")


def empty_dimension(spark, key: str, attributes: Sequence[str], extra: dict[str, Column] | None = None) -> DataFrame:
    """A dimension holding only its unknown member."""
    return unknown_row(spark, key, attributes, extra)


WIDTH = 3  # the widest natural key among the dimensions (provider)


def _stacked_keys(prefix: str = "__a") -> list[str]:
    return [f"{prefix}{i}" for i in range(WIDTH)]


def merge_many(
    values: DataFrame,
    starts: dict[str, tuple[DataFrame, str, Sequence[str], bool]],
    case_sensitive: bool = False,
) -> DataFrame:
    """New members of several dimensions at once, keyed after each one's maximum.

    ``values`` is a stacked DataFrame ``(dimension, __a0.., __o)``: each row one
    attribute tuple (padded with NULLs) and its order, (row id, role). ``starts`` maps a
    dimension name to ``(members, key, attributes, current_only)``. One
    aggregate finds every dimension's distinct tuples with their first
    spelling, one anti-join drops those already members, and the new ones are
    numbered per dimension in match-key order. Returns
    ``(dimension, key, __a0.., )`` rows of new members only, checkpointed.
    """
    from ambulo.session import checkpoint_root

    checkpoint_root(values.sparkSession)
    attrs = _stacked_keys()
    keys = [f"__k{i}" for i in range(WIDTH)]
    present = None
    for a in attrs:
        cond = F.col(a).isNotNull()
        present = cond if present is None else (present | cond)
    # spellings are first made few by an aggregate in numbers alone, which needs no sort
    row_id, role = (F.col("__o").getField(name) for name in values.schema["__o"].dataType.names)
    spelled = values.filter(present).groupBy("dimension", *attrs, role.alias("__role")).agg(F.min(row_id).alias("__id"))
    keyed = spelled.withColumn("__o", F.struct("__id", "__role")).withColumns({k: match_key(a, case_sensitive) for k, a in zip(keys, attrs)})
    cands = keyed.groupBy("dimension", *keys).agg(F.min_by(F.struct(*attrs), F.col("__o")).alias("__m"))
    known = None
    tops = None
    for name, (members, key, attributes, current_only) in starts.items():
        live = members.filter(F.col("is_current")) if current_only else members
        padded = [F.col(a) for a in attributes] + [F.lit(None).cast("string")] * (WIDTH - len(attributes))
        part = live.select(F.lit(name).alias("dimension"), *[match_key(p, case_sensitive).alias(k) for p, k in zip(padded, keys)])
        known = part if known is None else known.unionByName(part)
        top = members.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("__top")).select(F.lit(name).alias("dimension"), "__top")
        tops = top if tops is None else tops.unionByName(top)
    new = cands.join(known.distinct(), ["dimension", *keys], "left_anti")
    numbered = number_rows(new, ["dimension", *keys], "__number")
    firsts = numbered.groupBy("dimension").agg(F.min("__number").alias("__first")).join(tops, "dimension")
    key = (F.col("__top") + F.col("__number") - F.col("__first") + 1).cast("int")
    keyed = numbered.join(firsts, "dimension").withColumn("__key", key)
    return keyed.select("dimension", "__key", *[F.col(f"__m.{a}").alias(a) for a in attrs]).checkpoint(eager=True)
