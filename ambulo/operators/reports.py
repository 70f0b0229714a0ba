"""Reporting operators over silver rows.

County groups ignore case (``upper(incident_county)``) and show the spelling
on the group's lowest silver id. Every report aggregates first (partial then
final aggregation, so a hot county combines map-side) and runs windows only
over the aggregated rows, which are bounded by groups x days, never by raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ambulo import spec

COUNTY_GROUP = "__county"


def county_group(df: DataFrame) -> DataFrame:
    return df.withColumn(COUNTY_GROUP, F.upper("incident_county"))


def first_county(col: str = "incident_county") -> Column:
    """Aggregate giving the (silver id, spelling) pair with the lowest id."""
    return F.min(F.struct("silver_id", F.col(col).alias("spelling"))).alias("__first")


def show_county(agg: DataFrame, out: str = "incident_county", group: str = COUNTY_GROUP) -> DataFrame:
    """Replace per-cell first spellings by the county group's first spelling."""
    w = Window.partitionBy(group)
    return agg.withColumn(out, F.min("__first").over(w).getField("spelling"))


def county_month_rollup(clean: DataFrame) -> DataFrame:
    """Counts by (county, month), per county over all months, and a grand total."""
    spelled = clean.groupBy("incident_county", F.trunc("incident_date", "month").alias("month")).agg(
        F.min("silver_id").alias("silver_id"),
        F.count(F.lit(1)).alias("incidents"),
        F.count_if(F.col("injury_flg") == "Y").alias("injuries"),
    )
    agg = (
        county_group(spelled)
        .rollup(COUNTY_GROUP, "month")
        .agg(
            first_county(),
            F.sum("incidents").alias("incidents"),
            F.sum("injuries").alias("injuries"),
            F.grouping_id().alias("__gid"),
        )
    )
    level = F.when(F.col("__gid") == 0, 0).when(F.col("__gid") == 1, 1).otherwise(2)
    w = Window.partitionBy(COUNTY_GROUP, F.col("__gid") == 3)
    named = agg.withColumn("incident_county", F.when(F.col("__gid") != 3, F.min("__first").over(w).getField("spelling")))
    return named.select("incident_county", "month", level.alias("level"), "incidents", "injuries")


def hour_weekday_grid(clean: DataFrame) -> DataFrame:
    """Incidents by weekday (Sunday 1) and hour, with their share of all rows."""
    agg = clean.groupBy(
        F.dayofweek("incident_dttm").alias("day_of_week"), F.hour("incident_dttm").alias("hour")
    ).agg(F.count(F.lit(1)).alias("incidents"))
    total = F.sum("incidents").over(Window.partitionBy())  # at most 168 rows
    return agg.withColumn("share", F.col("incidents") / total)


def daily_county_counts(clean: DataFrame) -> DataFrame:
    """Incidents per county group and date; raw rows are counted by exact spelling, all in numbers."""
    spelled = clean.groupBy("incident_county", "incident_date").agg(
        F.min("silver_id").alias("silver_id"), F.count(F.lit(1)).alias("incidents")
    )
    return county_group(spelled).groupBy(COUNTY_GROUP, "incident_date").agg(
        first_county(), F.sum("incidents").alias("incidents")
    )


def rolling_county_volume(clean: DataFrame, days: int = 28) -> DataFrame:
    """Per county and day with incidents: that day's count and the trailing
    ``days``-day sum (calendar days, so missing days count 0)."""
    daily = show_county(daily_county_counts(clean))
    w = Window.partitionBy(COUNTY_GROUP).orderBy(F.unix_date("incident_date")).rangeBetween(-(days - 1), 0)
    return daily.select("incident_county", "incident_date", "incidents", F.sum("incidents").over(w).alias(f"rolling_{days}d"))


def dense_daily_series(clean: DataFrame) -> DataFrame:
    """Every date from each county's first to last incident, 0 where none."""
    daily = show_county(daily_county_counts(clean))
    spans = daily.groupBy(COUNTY_GROUP, "incident_county").agg(
        F.min("incident_date").alias("lo"), F.max("incident_date").alias("hi")
    )
    calendar = spans.select(COUNTY_GROUP, "incident_county", F.explode(F.sequence("lo", "hi")).alias("incident_date"))
    counts = daily.select(COUNTY_GROUP, "incident_date", "incidents")
    return calendar.join(counts, [COUNTY_GROUP, "incident_date"], "left").select(
        "incident_county", "incident_date", F.coalesce("incidents", F.lit(0)).cast("bigint").alias("incidents")
    )


def top_complaints(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent dispatch complaints per county, ties kept (dense rank)."""
    cells = county_group(clean).groupBy(COUNTY_GROUP, F.upper("chief_complaint_dispatch").alias("__complaint")).agg(
        first_county(),
        F.min(F.struct("silver_id", F.col("chief_complaint_dispatch").alias("spelling"))).alias("__cfirst"),
        F.count(F.lit(1)).alias("incidents"),
    )
    named = show_county(cells).filter(F.col("__complaint").isNotNull()).withColumn(
        "chief_complaint_dispatch", F.min("__cfirst").over(Window.partitionBy("__complaint")).getField("spelling")
    )
    ranked = named.withColumn(
        "rank", F.dense_rank().over(Window.partitionBy(COUNTY_GROUP).orderBy(F.desc("incidents"))).cast("int")
    )
    return ranked.filter(F.col("rank") <= k).select("incident_county", "chief_complaint_dispatch", "incidents", "rank")


def disposition_crosstab(clean: DataFrame) -> DataFrame:
    return clean.groupBy(
        F.upper("disposition_ed").alias("disposition_ed"), F.upper("disposition_hospital").alias("disposition_hospital")
    ).agg(F.count(F.lit(1)).alias("incidents"))


# Service levels given their own pivot column (upper-cased value -> column).
PIVOT_LEVELS = {
    "BASIC LIFE SUPPORT": "basic_life_support",
    "ADVANCED LIFE SUPPORT": "advanced_life_support",
    "PARAMEDIC": "paramedic",
    "EMT": "emt",
}


def provider_level_pivot(clean: DataFrame) -> DataFrame:
    """Incidents per county with one column per service level plus ``other``.

    Written as conditional counts in one aggregate, so no distinct-values pass
    is needed to discover pivot columns."""
    level = F.upper("provider_type_service_level")
    other = level.isNull() | ~level.isin(*PIVOT_LEVELS)
    agg = county_group(clean).groupBy(COUNTY_GROUP).agg(
        first_county(),
        *[F.count_if(level == F.lit(v)).alias(c) for v, c in PIVOT_LEVELS.items()],
        F.count_if(other).alias("other"),
    )
    return agg.select(F.col("__first.spelling").alias("incident_county"), *PIVOT_LEVELS.values(), "other")


def interval_disagreements(clean: DataFrame, tolerance_mins: int = 1) -> DataFrame:
    """Rows whose stated scene minutes differ from notified->on-scene by more than the tolerance."""
    secs = F.timestamp_diff("SECOND", F.col("unit_notified_by_dispatch_dttm"), F.col("unit_arrived_on_scene_dttm"))
    computed = F.floor(secs / 60).cast("bigint")
    out = clean.select("silver_id", "provider_to_scene_mins", computed.alias("computed_mins"))
    return out.filter(
        F.col("computed_mins").isNotNull()
        & F.col("provider_to_scene_mins").isNotNull()
        & (F.abs(F.col("provider_to_scene_mins") - F.col("computed_mins")) > F.lit(tolerance_mins))
    )


def milestone_anomalies(clean: DataFrame, steps: Sequence[str] = spec.MILESTONES) -> DataFrame:
    """Adjacent non-NULL milestones (NULLs skipped) that run backwards.

    Done per row with array higher-order functions: no shuffle, no UDF.
    """
    times = F.array(*[F.struct(F.lit(s).alias("step"), F.col(s).alias("ts")) for s in steps])
    present = F.filter(times, lambda x: x["ts"].isNotNull())
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(present) - 1, F.lit(1))),
        lambda i: F.struct(F.get(present, i - 1).alias("a"), F.get(present, i).alias("b")),
    )
    exploded = clean.select("silver_id", F.explode(F.filter(pairs, lambda p: p["b"].isNotNull())).alias("p"))
    back = F.timestamp_diff("SECOND", F.col("p.b.ts"), F.col("p.a.ts"))
    return exploded.select(
        "silver_id", F.col("p.a.step").alias("first_step"), F.col("p.b.step").alias("second_step"), back.alias("seconds_back")
    ).filter(F.col("seconds_back") > 0)


def late_arrival_lag(clean: DataFrame, late_days: int = 30) -> DataFrame:
    lag = F.datediff(F.to_date("load_utc"), F.col("incident_date"))
    return (
        clean.withColumn("lag_days", lag)
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("lag_days").cast("int").alias("min_lag"),
            F.max("lag_days").cast("int").alias("max_lag"),
            F.count_if(F.col("lag_days") > late_days).alias("late_rows"),
        )
    )


# Whole words (case ignored) marking a suspected overdose.
OVERDOSE_WORDS = ("overdose", "opioid", "poisoning")


def keyword_matches(clean: DataFrame, words: Sequence[str] = OVERDOSE_WORDS) -> DataFrame:
    pattern = r"(?i)\b(" + "|".join(words) + r")\b"
    cols = ("chief_complaint_dispatch", "primary_symptom", "provider_impression_primary")
    hit = None
    for c in cols:
        cond = F.coalesce(F.col(c).rlike(pattern), F.lit(False))
        hit = cond if hit is None else (hit | cond)
    return clean.filter(hit).select("silver_id", "incident_date", "incident_county", "naloxone_given_flg")


def monthly_change(clean: DataFrame) -> DataFrame:
    """Per county and month with incidents: the count, the previous calendar month's, the change."""
    month = F.trunc("incident_date", "month")
    monthly = show_county(
        county_group(clean).groupBy(COUNTY_GROUP, month.alias("month")).agg(first_county(), F.count(F.lit(1)).alias("incidents"))
    )
    prev = monthly.select(
        COUNTY_GROUP, F.add_months("month", 1).alias("month"), F.col("incidents").alias("previous")
    )
    joined = monthly.join(prev, [COUNTY_GROUP, "month"], "left").withColumn("previous", F.coalesce("previous", F.lit(0)).cast("bigint"))
    return joined.select(
        "incident_county", "month", "incidents", "previous", (F.col("incidents") - F.col("previous")).alias("change")
    )


def provider_response_ranking(clean: DataFrame) -> DataFrame:
    """Provider (structure, service) pairs ranked by lower-median scene minutes per county.

    The exact lower median uses ``percentile_disc``, whose buffer holds one
    counter per distinct value (minutes take few values), merged map-side.
    """
    cells = county_group(clean).groupBy(
        COUNTY_GROUP,
        F.upper("provider_type_structure").alias("provider_type_structure"),
        F.upper("provider_type_service").alias("provider_type_service"),
    ).agg(
        first_county(),
        F.count("provider_to_scene_mins").alias("encounters"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY provider_to_scene_mins)").cast("int").alias("median_mins"),
    )
    ranked = show_county(cells).filter(F.col("encounters") > 0).withColumn(
        "rank", F.rank().over(Window.partitionBy(COUNTY_GROUP).orderBy("median_mins")).cast("int")
    )
    return ranked.select(
        "incident_county", "provider_type_structure", "provider_type_service", "encounters", "median_mins", "rank"
    )


def response_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p25/p50/p75/p90 of scene minutes per county group.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is a
    partial-then-final aggregate; rank error is at most n / ``accuracy``.
    """
    rows = county_group(clean).filter(F.col("provider_to_scene_mins").isNotNull())
    agg = rows.groupBy(F.col(COUNTY_GROUP).alias("county_group")).agg(
        F.count(F.lit(1)).alias("encounters"),
        F.percentile_approx("provider_to_scene_mins", [0.25, 0.5, 0.75, 0.9], accuracy).alias("q"),
    )
    return agg.select(
        "county_group", "encounters", *[F.col("q")[i].cast("int").alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))]
    )


def incident_bursts(clean: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per county group, incidents split into bursts by gaps over ``gap_minutes``.

    No window ever holds a whole county. Rows are collapsed to distinct
    (county, second) counts; gaps are found inside (county, day) slices, and
    a day's first incident starts a real burst only if the previous day's last
    incident is more than the gap away (a window over per-day summaries, at
    most one row per calendar day). Each local burst is then attached to the
    real burst it continues: the latest real start at or before it, a running
    maximum over the same day summaries. Bursts spanning days merge in a final
    aggregate.
    """
    gap = gap_minutes * 60
    per_time = county_group(clean).groupBy(F.col(COUNTY_GROUP).alias("county_group"), "incident_dttm").agg(
        F.count(F.lit(1)).alias("n")
    ).withColumn("day", F.to_date("incident_dttm"))
    slice_w = Window.partitionBy("county_group", "day").orderBy("incident_dttm")
    since = F.timestamp_diff("SECOND", F.lag("incident_dttm").over(slice_w), F.col("incident_dttm"))
    local = per_time.withColumn("__start", F.when(since.isNull() | (since > gap), 1).otherwise(0))
    local = local.withColumn("__no", F.sum("__start").over(slice_w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = local.groupBy("county_group", "day", "__no").agg(
        F.min("incident_dttm").alias("p_start"), F.max("incident_dttm").alias("p_end"), F.sum("n").alias("n")
    )
    days = pieces.groupBy("county_group", "day").agg(
        F.min("p_start").alias("first_ts"),
        F.max("p_end").alias("last_ts"),
        F.max("__no").alias("pieces"),
        F.max("p_start").alias("last_piece_start"),
    )
    day_w = Window.partitionBy("county_group").orderBy("day")
    prev_end = F.lag("last_ts").over(day_w)
    days = days.withColumn(
        "__real_first", F.when(prev_end.isNull() | (F.timestamp_diff("SECOND", prev_end, F.col("first_ts")) > gap), F.col("first_ts"))
    ).withColumn("__inner", F.when(F.col("pieces") > 1, F.col("last_piece_start")))
    upto_here = F.max("__real_first").over(day_w.rowsBetween(Window.unboundedPreceding, 0))
    before = F.max("__inner").over(day_w.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("__anchor", F.greatest(upto_here, before)).select("county_group", "day", "__anchor")
    anchored = pieces.join(days, ["county_group", "day"]).withColumn(
        "burst_start", F.when(F.col("__no") == 1, F.col("__anchor")).otherwise(F.col("p_start"))
    )
    return anchored.groupBy("county_group", "burst_start").agg(
        F.max("p_end").alias("burst_end"), F.sum("n").alias("incidents")
    ).select("county_group", "burst_start", "burst_end", "incidents")


def response_sla(clean: DataFrame, threshold_mins: int = 8) -> DataFrame:
    """Per county and month: encounters with stated scene minutes, how many
    reached the scene within ``threshold_mins``, and that share."""
    cells = county_group(clean).groupBy(COUNTY_GROUP, F.trunc("incident_date", "month").alias("month")).agg(
        first_county(),
        F.count("provider_to_scene_mins").alias("encounters"),
        F.count_if(F.col("provider_to_scene_mins") <= F.lit(threshold_mins)).alias("within_threshold"),
    )
    return show_county(cells).filter(F.col("encounters") > 0).select(
        "incident_county", "month", "encounters", "within_threshold",
        (F.col("within_threshold") / F.col("encounters")).alias("share_within"),
    )


def peak_in_progress(clean: DataFrame, start: str, ends: Sequence[str]) -> DataFrame:
    """Per county and day on which encounters start: the most in progress at once, and when first reached.

    An encounter runs from ``start`` up to, not including, its latest ``ends``
    time; rows without a start, an end, or any length are left out. Starts and
    ends are summed per county and second. Each day then opens with what
    earlier days left in progress, so no window holds more than one county's
    days or one day's seconds.
    """
    spans = county_group(clean).select(COUNTY_GROUP, F.col(start).alias("begin"), F.greatest(*ends).alias("end")).filter("begin < end")
    edge = lambda at, change, starts: F.struct(F.col(at).alias("at"), F.lit(change).alias("change"), F.lit(starts).alias("starts"))
    edges = spans.select(COUNTY_GROUP, F.explode(F.array(edge("begin", 1, 1), edge("end", -1, 0))).alias("e")).select(COUNTY_GROUP, "e.*")
    moments = edges.groupBy(COUNTY_GROUP, F.to_date("at").alias("day"), "at").agg(F.sum("change").alias("change"), F.sum("starts").alias("starts"))
    earlier_days = Window.partitionBy(COUNTY_GROUP).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = moments.groupBy(COUNTY_GROUP, "day").agg(F.sum("change").alias("change"))
    opening = days.select(COUNTY_GROUP, "day", F.coalesce(F.sum("change").over(earlier_days), F.lit(0)).alias("opening"))
    so_far = Window.partitionBy(COUNTY_GROUP, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    counted = moments.withColumn("running", F.sum("change").over(so_far)).filter("starts > 0").join(opening, [COUNTY_GROUP, "day"])
    open_now = counted.withColumn("encounters", F.col("opening") + F.col("running"))
    best = open_now.groupBy(COUNTY_GROUP, "day").agg(F.max("encounters").alias("encounters"))
    return open_now.join(best, [COUNTY_GROUP, "day", "encounters"]).groupBy(COUNTY_GROUP, "day", "encounters").agg(F.min("at").alias("at")).select(
        F.col(COUNTY_GROUP).alias("county"), F.col("day").alias("notified_date"), F.col("encounters").alias("peak_encounters"), F.col("at").alias("peak_at")
    )


def monthly_revisions(clean: DataFrame, loads: DataFrame) -> DataFrame:
    """How each month's incident total grew load after load.

    ``loads`` holds ``run_id`` and ``min_bronze_id`` of every landed load. A month
    has a row for each load from the first that brought one of its incidents,
    also for later ones that brought none. Windows run over loads and over
    (month, load), never over incidents.
    """
    number = F.row_number().over(Window.orderBy("min_bronze_id")).alias("load_number")
    numbered = loads.select("run_id", number)
    added = clean.groupBy(F.trunc("incident_date", "month").alias("incident_month"), "run_id").agg(F.count(F.lit(1)).alias("incidents_added"))
    added = added.join(numbered, "run_id").drop("run_id")
    last = numbered.agg(F.max("load_number")).scalar()
    months = added.groupBy("incident_month").agg(F.min("load_number").alias("first"), F.sum("incidents_added").alias("total"))
    every = months.select("incident_month", "total", F.explode(F.sequence("first", last)).alias("load_number"))
    filled = every.join(added, ["incident_month", "load_number"], "left").fillna(0, ["incidents_added"])
    known = F.sum("incidents_added").over(Window.partitionBy("incident_month").orderBy("load_number"))
    return filled.withColumn("incidents_known", known).join(numbered, "load_number").select(
        "incident_month", "run_id", "load_number", "incidents_added", "incidents_known",
        (F.col("incidents_known") / F.col("total")).alias("share_of_latest"),
    )
