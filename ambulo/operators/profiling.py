"""Profiles of raw bronze values.

Each profile stacks the profiled columns into (column, value) pairs and
aggregates them; repeated values combine map-side before any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ambulo.functions.flags import normalize_flag
from ambulo.functions.text import clean_text
from ambulo.functions.timestamps import canonical_time, timestamp_form


def stack(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = (), name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per input row and column: ``keep`` columns, the column's name, its value."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in cols])
    return df.select(*keep, F.explode(pairs).alias("__p")).select(*keep, f"__p.{name}", f"__p.{value}")


def value_profile(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, blanks, exact distinct values, max and mean length."""
    counted = stack(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    length = F.length("value")
    return counted.groupBy("column_name").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_values"),
        F.sum(F.when(F.trim("value") == F.lit(""), F.col("n")).otherwise(0)).alias("blank_values"),
        F.count("value").alias("distinct_values"),
        F.max(length).cast("int").alias("max_length"),
        (F.sum(length * F.col("n")) / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("avg_length"),
    )


def flag_census(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Raw flag tokens exactly as stored, with counts and what each normalises to."""
    counted = stack(df, cols, name="flag_column", value="raw_token").groupBy("flag_column", "raw_token").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return counted.withColumn("normalized", normalize_flag("raw_token"))


def timestamp_census(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (time column, accepted form), including blank and invalid."""
    # the canonical text comes out of a generator, so that its regular expression runs once per value
    texts = stack(df, cols).select("*", F.inline(F.array(F.struct(canonical_time("value").alias("text")))))
    return texts.groupBy("column_name", timestamp_form("value", F.col("text")).alias("form")).agg(F.count(F.lit(1)).alias("rows"))


def spelling_variants(df: DataFrame, col: str) -> DataFrame:
    """Cleaned spellings and their counts under each case-insensitive group."""
    cleaned = df.select(clean_text(col).alias("spelling")).filter(F.col("spelling").isNotNull())
    return cleaned.groupBy(F.upper("spelling").alias("county_group"), "spelling").agg(F.count(F.lit(1)).alias("rows"))


def width_overflow(df: DataFrame, cols: Sequence[str], width: int = 255, id_col: str = "silver_id") -> DataFrame:
    """(row, column, length) for values longer than ``width`` characters.

    Rows without such a value are left out first, which Spark does before the
    joins that ``df`` comes from, so that they don't move.
    """
    wide = df.filter(F.greatest(*[F.length(c) for c in cols], F.lit(0)) > width)
    longs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.length(c).cast("int").alias("length")) for c in cols])
    over = F.filter(longs, lambda x: x["length"] > width)
    return wide.select(id_col, F.explode(over).alias("o")).select(id_col, "o.column_name", "o.length")


def within_run_twins(hashed: DataFrame) -> DataFrame:
    """Fingerprints occurring more than once inside one run."""
    return (
        hashed.groupBy("run_id", "record_hash")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("source_row_num").alias("first_source_row_num"))
        .filter(F.col("copies") > 1)
    )


def redelivered_runs(hashed: DataFrame) -> DataFrame:
    """Runs whose multiset of fingerprints equals that of an earlier run.

    Each run gets a multiset digest: the 128-bit-safe sum of 64-bit hashes of
    its (fingerprint, count) pairs, with its row and distinct counts. Equal
    digests mark equal multisets; the earliest run (lowest bronze id) of each
    digest is the original.
    """
    per_hash = hashed.groupBy("run_id", "record_hash").agg(F.count(F.lit(1)).alias("n"))
    digest = per_hash.groupBy("run_id").agg(
        F.sum(F.xxhash64("record_hash", "n").cast("decimal(38,0)")).alias("d1"),
        F.sum(F.hash("record_hash", "n").cast("decimal(38,0)")).alias("d2"),
        F.count(F.lit(1)).alias("distinct_hashes"),
        F.sum("n").alias("rows"),
    )
    runs = hashed.groupBy("run_id").agg(F.min("bronze_id").alias("first_id"), F.min("file_name").alias("file_name"))
    keyed = digest.join(runs, "run_id")
    sig = ["d1", "d2", "distinct_hashes", "rows"]
    firsts = keyed.groupBy(*sig).agg(F.min_by("run_id", "first_id").alias("first_run_id"), F.min("first_id").alias("__min"))
    return (
        keyed.join(firsts, sig)
        .filter(F.col("first_id") > F.col("__min"))
        .select("run_id", "file_name", "first_run_id", "rows")
    )


def distinct_estimates(hashed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct fingerprints per run plus one all-runs row (run_id NULL)."""
    agg = hashed.rollup("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("record_hash", rsd).alias("distinct_estimate"),
        F.grouping_id().alias("__g"),
    )
    return agg.select(F.when(F.col("__g") == 0, F.col("run_id")).alias("run_id"), "rows", "distinct_estimate")


def stratified_sample(df: DataFrame, stratum: str, id_col: str, n: int = 100, seed: int = 42, salts: int = 64) -> DataFrame:
    """Up to ``n`` rows per stratum, each row equally likely, reproducible by ``seed``.

    Each row draws a pseudo-random key from (seed, id); a stratum's sample is
    its ``n`` smallest keys. The top-n runs in two steps, first inside
    (stratum, salt) slices and then over at most ``n * salts`` survivors, so a
    stratum holding a third of all rows never lands whole in one task.
    """
    from pyspark.sql.window import Window

    keyed = df.withColumn("__r", F.xxhash64(F.lit(seed), F.col(id_col))).withColumn("__salt", F.pmod(F.col("__r"), F.lit(salts)))
    local = Window.partitionBy(stratum, "__salt").orderBy("__r", id_col)
    first = keyed.withColumn("__i", F.row_number().over(local)).filter(F.col("__i") <= n)
    final = Window.partitionBy(stratum).orderBy("__r", id_col)
    return first.withColumn("__j", F.row_number().over(final)).filter(F.col("__j") <= n).drop("__r", "__salt", "__i", "__j")


def value_drift(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per run (but the first) and column: how far its mix of values lies from all earlier runs'.

    ``drift`` is half the summed difference of the values' shares, from 0 (same
    mix) to 1 (no common value). That equals one minus the summed smaller
    shares, so only values the run itself holds need looking up. Shares are
    compared as whole numbers over a common denominator, hence exactly. NULL is
    a value of its own. Runs are in the order of their lowest bronze id.
    """
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    runs = df.groupBy("run_id").agg(F.min("bronze_id").alias("first_id"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)  # one row per run
    runs = runs.withColumn("earlier_rows", F.sum("rows").over(before))
    counts = stack(df, cols, ["run_id"]).groupBy("run_id", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    same_value = Window.partitionBy("column_name", "value").orderBy("first_id").rowsBetween(Window.unboundedPreceding, -1)
    seen = counts.join(runs, "run_id").withColumn("earlier", F.coalesce(F.sum("n").over(same_value), F.lit(0)))
    common = F.least(exact("n") * exact("earlier_rows"), exact("earlier") * exact("rows"))
    per = seen.filter(F.col("earlier_rows").isNotNull()).groupBy("run_id", "column_name", "rows", "earlier_rows").agg(
        F.sum(common).alias("common"), F.count_if(F.col("earlier") == 0).alias("new_values")
    )
    whole = exact("rows") * exact("earlier_rows")
    drift = (whole - F.col("common")).cast("double") / whole.cast("double")
    return per.select("run_id", "column_name", "rows", drift.alias("drift"), "new_values")
