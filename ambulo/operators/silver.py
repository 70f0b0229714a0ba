"""Silver: clean, type, validate, fingerprint and de-duplicate bronze rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambulo import spec
from ambulo.functions.flags import INVALID, normalize_flag
from ambulo.functions.hashing import record_hash
from ambulo.functions.numbers import parse_int
from ambulo.functions.text import clean_text
from ambulo.functions.timestamps import canonical_time, time_of
from ambulo.session import stored

TWIN_MODES = ("run", "batch", "first")

# Raw values a reject row keeps, exactly as landed.
RAW_SNAPSHOT = ("incident_dt", "incident_county", "primary_symptom", "provider_type_service_level")


# ---------------------------------------------------------------- selection


def rows_after(bronze: DataFrame, mark: int | Column, upper: int | Column | None = None, id_col: str = "bronze_id") -> DataFrame:
    """Bronze rows past ``mark`` (from any run), up to ``upper`` inclusive.

    Both bounds are literals, so the range reaches the Parquet scan as pushed
    filters and row groups outside it are skipped.
    """
    cond = F.col(id_col) > F.lit(mark) if not isinstance(mark, Column) else F.col(id_col) > mark
    if upper is not None:
        cond = cond & (F.col(id_col) <= (upper if isinstance(upper, Column) else F.lit(upper)))
    return bronze.filter(cond)


def next_batch(bronze: DataFrame, mark: int, n: int = 50_000, id_col: str = "bronze_id") -> DataFrame:
    """The ``n`` lowest ids above ``mark`` (a top-k; partial top-k per task, then one merge)."""
    return rows_after(bronze, mark, id_col=id_col).orderBy(id_col).limit(n)


def rows_with_ids(rows: DataFrame, ids: DataFrame, id_col: str = "bronze_id") -> DataFrame:
    """The rows whose id is among ``ids`` (a column ``id_col``); wide rows stay where they lie.

    Ids are packed 64 to a number, and these numbers go to every task: some 40
    bytes for 64 neighbouring ids, so a load's range of 200 million takes 125 MB
    at most.
    """
    block = F.shiftright(F.col(id_col), 6)
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(id_col).bitwiseAND(F.lit(63)).cast("int"))
    packed = ids.groupBy(block.alias("__block")).agg(F.bit_or(bit).alias("__bits"))
    return rows.join(F.broadcast(packed), (block == F.col("__block")) & (F.col("__bits").bitwiseAND(bit) != 0), "left_semi")


# ------------------------------------------------------------ typed columns


def clean_text_columns(df: DataFrame, cols: Sequence[str] = spec.TEXT_COLUMNS) -> DataFrame:
    return df.withColumns({c: clean_text(c) for c in cols})


def parse_timestamps(df: DataFrame, cols: dict[str, str] = spec.TIMESTAMP_COLUMNS) -> DataFrame:
    """Raw time text -> ``timestamp_ntz``; the canonical texts are projected first
    so each column's regular expression runs once per row."""
    names = [f"__ts_{raw}" for raw in cols]
    # The texts come out of a generator (``inline`` of a one-element array), so
    # the optimizer cannot push a later filter on the parsed times below this
    # point, which would inline and repeat the regular expressions there.
    texts = F.struct(*[canonical_time(raw).alias(n) for raw, n in zip(cols, names)])
    out = df.select("*", F.inline(F.array(texts)))
    out = out.withColumns({typed: time_of(F.col(n)) for (raw, typed), n in zip(cols.items(), names)})
    return out.drop(*names)


def parse_ints(df: DataFrame, cols: Sequence[str] = spec.MINUTE_COLUMNS) -> DataFrame:
    return df.withColumns({c: parse_int(c) for c in cols})


def normalize_flags(df: DataFrame, cols: Sequence[str] = spec.FLAG_COLUMNS) -> DataFrame:
    return df.withColumns({c: normalize_flag(c) for c in cols})


def reject_reason(rules: Sequence[tuple[str, str, str]] = spec.REJECT_RULES) -> Column:
    """The first rule a typed row fails, or NULL for a valid row."""
    expr = None
    for error_type, column, test in rules:
        failed = F.col(column).isNull() if test == "null" else (F.col(column) == F.lit(INVALID))
        expr = F.when(failed, F.lit(error_type)) if expr is None else expr.when(failed, F.lit(error_type))
    return expr


def add_record_hash(df: DataFrame, cols: Sequence[str] = spec.HASH_ORDER, name: str = "record_hash") -> DataFrame:
    return df.withColumn(name, record_hash(list(cols)))


def spread(df: DataFrame) -> DataFrame:
    """Give a CPU-heavy projection every core when the input has fewer splits
    than cores (one small file is one split). Large inputs, which already
    have many splits, are left as they are: no shuffle. Rows are dealt out by
    their id, which needs no sort and gives a repeated task the same rows."""
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, "bronze_id")
    return df


def silver_columns(times: dict[str, str] = spec.TIMESTAMP_COLUMNS) -> list[str]:
    """The silver clean table's columns, in order, without event times that ``times`` lacks."""
    left_out = set(spec.TIMESTAMP_COLUMNS.values()) - set(times.values())
    return [c for c in spec.SILVER_COLUMNS if c not in left_out]


def standardize(bronze: DataFrame, times: dict[str, str] = spec.TIMESTAMP_COLUMNS) -> DataFrame:
    """Type every bronze row once: the silver columns plus ``error_type``.

    ``times`` names the event times to parse; the incident time, which the
    rules read, must be among them.

    One narrow projection (no shuffle). The fingerprint is taken from the raw
    values, so it is computed before the raw columns are replaced.
    """
    return type_rows(spread(bronze), times)


def type_rows(bronze: DataFrame, times: dict[str, str] = spec.TIMESTAMP_COLUMNS) -> DataFrame:
    """:func:`standardize` for rows that are spread over the cores already."""
    hashed = add_record_hash(bronze).withColumns({f"raw_{c}": F.col(c) for c in RAW_SNAPSHOT})
    typed = clean_text_columns(hashed)
    typed = parse_timestamps(typed, times)
    typed = parse_ints(typed)
    typed = normalize_flags(typed)
    typed = typed.withColumn("error_type", reject_reason())
    return typed.select(
        F.col("bronze_id").alias("silver_id"),
        *[c for c in silver_columns(times)[1:] if c not in ("incident_date", "record_hash")],
        F.to_date("incident_dttm").alias("incident_date"),
        "record_hash",
        "error_type",
        # raw snapshot kept for the reject table
        *[f"raw_{c}" for c in RAW_SNAPSHOT],
    )


def classify_narrow(bronze: DataFrame, keep: tuple[str, ...] = ("run_id", "file_name")) -> DataFrame:
    """``bronze_id``, the ``keep`` columns (raw), ``record_hash`` and ``error_type``,
    computed from only the columns the rules read: one event-time parse
    instead of six."""
    hashed = add_record_hash(spread(bronze))
    inputs = ["bronze_id", *keep, "record_hash", "incident_dt", "incident_county", *spec.FLAG_COLUMNS]
    timed = parse_timestamps(
        hashed.select(*dict.fromkeys(inputs), *[F.col(c).alias(f"__raw_{c}") for c in keep if c in ("incident_dt", "incident_county")]),
        {"incident_dt": "incident_dttm"},
    )
    raw_kept = [F.col(f"__raw_{c}") if c in ("incident_dt", "incident_county") else F.col(c) for c in keep]
    checked = timed.select(
        "bronze_id",
        *[col.alias(f"__keep_{c}") for col, c in zip(raw_kept, keep)],
        "record_hash",
        "incident_dttm",
        clean_text("incident_county").alias("incident_county"),
        *[normalize_flag(c).alias(c) for c in spec.FLAG_COLUMNS],
    )
    return checked.select(
        "bronze_id", *[F.col(f"__keep_{c}").alias(c) for c in keep], "record_hash", reject_reason().alias("error_type")
    )


def valid_fingerprints(bronze: DataFrame) -> DataFrame:
    """(silver_id, run_id, record_hash) of valid rows, from the narrow classification."""
    narrow = classify_narrow(bronze, ("run_id",))
    return narrow.filter(F.col("error_type").isNull()).select(F.col("bronze_id").alias("silver_id"), "run_id", "record_hash")


def valid_digests(bronze: DataFrame) -> DataFrame:
    """:func:`valid_fingerprints` in bytes, which take half the room of hex digits."""
    return valid_fingerprints(bronze).withColumn("record_hash", F.unhex("record_hash"))


def classify_rejects(bronze: DataFrame) -> DataFrame:
    """``bronze_id`` and the first failed rule (NULL when the row is valid)."""
    return classify_narrow(bronze, ()).select("bronze_id", "error_type")


# ----------------------------------------------------------------- rejects


def reject_rows(typed: DataFrame) -> DataFrame:
    """Reject-table rows for typed rows that failed a rule."""
    return typed.filter(F.col("error_type").isNotNull()).select(
        F.col("silver_id").alias("reject_id"),
        "run_id",
        "file_name",
        "load_utc",
        "source_row_num",
        "error_type",
        F.concat(F.lit(spec.REJECT_MESSAGE_PREFIX), F.col("silver_id").cast("string")).alias("error_message"),
        *[F.col(f"raw_{c}").alias(c) for c in RAW_SNAPSHOT],
    )


def new_rejects(rejects: DataFrame, existing: DataFrame | None = None, keys: Sequence[str] = ("run_id", "source_row_num")) -> DataFrame:
    """Quarantine each bad line once per (run, line).

    Lines already in ``existing`` are skipped (anti-join); repeats inside the
    batch keep the lowest reject id. The repeat check is an aggregate, so it
    combines map-side and a hot key never lands whole in one task.
    """
    keys = list(keys)
    if existing is not None:
        rejects = rejects.join(existing.select(*keys).distinct(), keys, "left_anti")
    cols = [c for c in rejects.columns if c not in keys]
    first = rejects.groupBy(*keys).agg(F.min(F.struct("reject_id", *[c for c in cols if c != "reject_id"])).alias("r"))
    return first.select(*[F.col(f"r.{c}") if c not in keys else F.col(c) for c in spec.REJECT_COLUMNS])


# ------------------------------------------------------------ known records


def drop_known_records(
    valid: DataFrame,
    known_hashes: DataFrame | None,
    twins: str = "run",
    mark: int = 0,
    batch_size: int = 50_000,
    id_col: str = "silver_id",
) -> DataFrame:
    """Drop rows whose fingerprint is already known, then resolve identical rows.

    Where ``known_hashes`` names the ``run_id`` a record entered from, further
    identical lines of that same run stay: a run loaded in several batches ends
    as if loaded in one.

    ``twins`` decides which of several pending rows with one fingerprint load:

    * ``run``   - every row of the run holding the lowest id (identical lines
      inside one file may be different patients, so they all stay)
    * ``batch`` - every row of the batch holding the lowest id, the batch
      number being ``(id - mark - 1) div batch_size``
    * ``first`` - only the row with the lowest id

    The winner per fingerprint is found with a grouped ``min`` (partial
    aggregation, so a fingerprint held by a third of all rows is combined
    map-side) and applied with a semi-join, which adaptive execution splits
    when a key is skewed.
    """
    if twins not in TWIN_MODES:
        raise ValueError(f"twins must be one of {TWIN_MODES}")
    remaining = valid
    if known_hashes is not None:
        entered_from = F.col("run_id") if "run_id" in known_hashes.columns else F.lit(None).cast("string")
        known = known_hashes.select(F.col("record_hash").alias("__hash"), entered_from.alias("__run")).distinct()
        elsewhere = (F.col("record_hash") == F.col("__hash")) & ~F.col("__run").eqNullSafe(F.col("run_id"))
        remaining = remaining.join(known, elsewhere, "left_anti")
    if twins == "first":
        winners = remaining.groupBy("record_hash").agg(F.min(id_col).alias(id_col))
        return remaining.join(winners, ["record_hash", id_col], "left_semi")
    if twins == "run":
        scope = F.xxhash64("run_id")  # a number, so that winners are found by hash aggregation
    else:
        scope = F.floor((F.col(id_col) - F.lit(mark) - 1) / F.lit(batch_size)).cast("bigint")
    scoped = remaining.withColumn("__scope", scope)
    winners = scoped.groupBy("record_hash").agg(F.min_by("__scope", F.col(id_col)).alias("__scope"))
    return scoped.join(winners, ["record_hash", "__scope"], "left_semi").drop("__scope")


def project_clean(df: DataFrame, times: dict[str, str] = spec.TIMESTAMP_COLUMNS) -> DataFrame:
    """The silver clean table's columns, in order."""
    return df.select(*silver_columns(times))


def silver_increment(
    bronze: DataFrame,
    mark: int,
    upper: int | None,
    known_hashes: DataFrame | None,
    twins: str = "run",
    batch_size: int = 50_000,
    existing_rejects: DataFrame | None = None,
    times: dict[str, str] = spec.TIMESTAMP_COLUMNS,
) -> tuple[DataFrame, DataFrame]:
    """Clean rows and new rejects for bronze rows in ``(mark, upper]``.

    Returns ``(clean, rejects)``; neither is written here. Which rows load is
    decided from fingerprints alone, and only those rows are typed.
    """
    pending = spread(rows_after(bronze, mark, upper))
    rejects = new_rejects(reject_rows(type_rows(pending, times)), existing_rejects)
    valid = stored(valid_digests(pending), "fingerprints")
    known = known_hashes.withColumn("record_hash", F.unhex("record_hash")) if known_hashes is not None else None
    kept = drop_known_records(valid, known, twins, mark, batch_size).select(F.col("silver_id").alias("bronze_id"))
    return project_clean(type_rows(rows_with_ids(pending, kept), times), times), rejects


def known_hashes_from_bronze(bronze: DataFrame, mark: int) -> DataFrame:
    """Fingerprints of valid bronze rows at or below ``mark``: what silver already holds.

    Used when a warehouse is attached to an existing bronze table whose earlier
    loads were published elsewhere.
    """
    return valid_fingerprints(bronze.filter(F.col("bronze_id") <= F.lit(mark))).select("record_hash").distinct()


def silver_full(
    bronze: DataFrame, twins: str = "run", batch_size: int = 50_000, times: dict[str, str] = spec.TIMESTAMP_COLUMNS
) -> DataFrame:
    """The whole silver clean table rebuilt from every bronze row, with the event times in ``times``."""
    clean, _ = silver_increment(bronze, 0, None, None, twins, batch_size, times=times)
    return clean


def exclude_rejected(df: DataFrame, rejects: DataFrame, keys: Sequence[str] = ("run_id", "source_row_num")) -> DataFrame:
    """Drop lines whose (run, line) is anywhere in the reject table."""
    return df.join(rejects.select(*keys).distinct(), list(keys), "left_anti")
