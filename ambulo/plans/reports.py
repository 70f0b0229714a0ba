"""Reporting jobs over silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ambulo.operators import reports as rep
from ambulo.operators import state, summary
from ambulo.plans.inputs import bronze, incidents, silver
from ambulo.plans.silver_sql import SILVER_SQL, spark_upper


def daily_county_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents, injuries and naloxone uses per incident date and county over all silver rows."""
    return summary.daily_summary(incidents(spark, folder))


def county_month_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents by county and month with county subtotals and a grand total."""
    return rep.county_month_rollup(incidents(spark, folder))


def incident_hour_weekday_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents by weekday and hour of day."""
    return rep.hour_weekday_grid(incidents(spark, folder))


def rolling_28day_county_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Per county and day, the day's incidents and the trailing 28-day sum."""
    return rep.rolling_county_volume(incidents(spark, folder), 28)


def county_daily_dense_series(spark: SparkSession, folder: str) -> DataFrame:
    """A gap-free daily incident series per county."""
    return rep.dense_daily_series(incidents(spark, folder))


def top_complaints_per_county(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The k most frequent dispatch complaints in each county, ties kept."""
    return rep.top_complaints(incidents(spark, folder), k)


def disposition_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Emergency-department disposition against hospital disposition."""
    return rep.disposition_crosstab(incidents(spark, folder))


def provider_level_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents per county, one column per provider service level."""
    return rep.provider_level_pivot(incidents(spark, folder))


def response_interval_consistency(spark: SparkSession, folder: str, tolerance_mins: int = 1) -> DataFrame:
    """Rows whose stated scene minutes disagree with their milestone times."""
    return rep.interval_disagreements(silver(spark, folder), tolerance_mins)


def milestone_order_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose milestone times run backwards."""
    return rep.milestone_anomalies(silver(spark, folder))


def late_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Days from incident to load, per delivered file."""
    return rep.late_arrival_lag(incidents(spark, folder))


def overdose_keyword_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters mentioning an overdose or opioid term, with naloxone use."""
    return rep.keyword_matches(incidents(spark, folder))


def monthly_change_by_county(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month change in incidents per county."""
    return rep.monthly_change(incidents(spark, folder))


def provider_response_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Provider pairs ranked by median minutes to scene within each county."""
    return rep.provider_response_ranking(incidents(spark, folder))


def approx_response_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of minutes to scene per county."""
    return rep.response_quantiles(incidents(spark, folder))


def response_time_sla_by_county(spark: SparkSession, folder: str, threshold_mins: int = 8) -> DataFrame:
    """Share of encounters reaching the scene within the threshold, per county and month."""
    return rep.response_sla(incidents(spark, folder), threshold_mins)


def county_incident_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Each county's incidents grouped into bursts separated by gaps over 30 minutes."""
    return rep.incident_bursts(incidents(spark, folder), 30)


def monthly_total_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each month's incident total grew load after load, to tell when it is complete enough to publish."""
    return rep.monthly_revisions(incidents(spark, folder), state.bronze_runs(bronze(spark, folder)))


# DuckDB statements of what some of these jobs return, over the input tables
# registered as views under their names.
DAILY_COUNTY_SUMMARY_SQL = f"""
WITH {SILVER_SQL},
grouped AS (SELECT *, {spark_upper('incident_county')} AS cg FROM silver),
named AS (SELECT *, arg_min(incident_county, silver_id) OVER (PARTITION BY cg) AS shown FROM grouped)
SELECT incident_date, shown AS incident_county, count(*) AS total_incidents,
       count(*) FILTER (WHERE injury_flg = 'Y') AS injury_yes, count(*) FILTER (WHERE naloxone_given_flg = 'Y') AS naloxone_yes
FROM named GROUP BY incident_date, cg, shown
"""

INCIDENT_HOUR_WEEKDAY_GRID_SQL = f"""
WITH {SILVER_SQL}
SELECT CAST(dayofweek(incident_dttm) + 1 AS INTEGER) AS day_of_week, CAST(hour(incident_dttm) AS INTEGER) AS hour,
       count(*) AS incidents, count(*) / sum(count(*)) OVER () AS share
FROM silver GROUP BY 1, 2
"""

DISPOSITION_CROSSTAB_SQL = f"""
WITH {SILVER_SQL}
SELECT {spark_upper('disposition_ed')} AS disposition_ed, {spark_upper('disposition_hospital')} AS disposition_hospital, count(*) AS incidents
FROM silver GROUP BY 1, 2
"""

LATE_ARRIVAL_LAG_SQL = f"""
WITH {SILVER_SQL}
SELECT file_name, count(*) AS rows, CAST(min(lag) AS INTEGER) AS min_lag, CAST(max(lag) AS INTEGER) AS max_lag,
       count(*) FILTER (WHERE lag > 30) AS late_rows
FROM (SELECT *, date_diff('day', incident_date, CAST(load_utc AS DATE)) AS lag FROM silver) GROUP BY file_name
"""

OVERDOSE_KEYWORD_MATCHES_SQL = f"""
WITH {SILVER_SQL}
SELECT silver_id, incident_date, incident_county, naloxone_given_flg FROM silver
WHERE coalesce(regexp_matches(chief_complaint_dispatch, '(?i)\\b(overdose|opioid|poisoning)\\b'), false)
   OR coalesce(regexp_matches(primary_symptom, '(?i)\\b(overdose|opioid|poisoning)\\b'), false)
   OR coalesce(regexp_matches(provider_impression_primary, '(?i)\\b(overdose|opioid|poisoning)\\b'), false)
"""

RESPONSE_INTERVAL_CONSISTENCY_SQL = f"""
WITH {SILVER_SQL}
SELECT silver_id, provider_to_scene_mins, computed_mins FROM (
  SELECT silver_id, provider_to_scene_mins,
         CAST(floor(date_diff('second', unit_notified_by_dispatch_dttm, unit_arrived_on_scene_dttm) / 60) AS BIGINT) AS computed_mins
  FROM silver)
WHERE computed_mins IS NOT NULL AND provider_to_scene_mins IS NOT NULL AND abs(provider_to_scene_mins - computed_mins) > 1
"""

PROVIDER_LEVEL_PIVOT_SQL = f"""
WITH {SILVER_SQL},
grouped AS (SELECT *, {spark_upper('incident_county')} AS cg, {spark_upper('provider_type_service_level')} AS lvl FROM silver)
SELECT arg_min(incident_county, silver_id) AS incident_county,
       count(*) FILTER (WHERE lvl = 'BASIC LIFE SUPPORT') AS basic_life_support,
       count(*) FILTER (WHERE lvl = 'ADVANCED LIFE SUPPORT') AS advanced_life_support,
       count(*) FILTER (WHERE lvl = 'PARAMEDIC') AS paramedic,
       count(*) FILTER (WHERE lvl = 'EMT') AS emt,
       count(*) FILTER (WHERE lvl IS NULL OR lvl NOT IN ('BASIC LIFE SUPPORT', 'ADVANCED LIFE SUPPORT', 'PARAMEDIC', 'EMT')) AS other
FROM grouped GROUP BY cg
"""

COUNTY_MONTH_ROLLUP_SQL = f"""
WITH {SILVER_SQL},
grouped AS (SELECT *, {spark_upper('incident_county')} AS cg, date_trunc('month', incident_date) AS m FROM silver),
named AS (SELECT *, arg_min(incident_county, silver_id) OVER (PARTITION BY cg) AS shown FROM grouped)
SELECT shown AS incident_county, CAST(m AS DATE) AS month, 0 AS level, count(*) AS incidents,
       count(*) FILTER (WHERE injury_flg = 'Y') AS injuries FROM named GROUP BY cg, shown, m
UNION ALL
SELECT shown, NULL, 1, count(*), count(*) FILTER (WHERE injury_flg = 'Y') FROM named GROUP BY cg, shown
UNION ALL
SELECT NULL, NULL, 2, count(*), count(*) FILTER (WHERE injury_flg = 'Y') FROM named
"""

_DAILY_SQL = f"""{SILVER_SQL},
grouped AS (SELECT *, {spark_upper('incident_county')} AS cg FROM silver),
named AS (SELECT *, arg_min(incident_county, silver_id) OVER (PARTITION BY cg) AS shown FROM grouped),
daily AS (SELECT cg, shown, incident_date, count(*) AS incidents FROM named GROUP BY cg, shown, incident_date)"""

ROLLING_28DAY_COUNTY_VOLUME_SQL = f"""
WITH {_DAILY_SQL}
SELECT shown AS incident_county, incident_date, incidents,
       sum(incidents) OVER (PARTITION BY cg ORDER BY incident_date RANGE BETWEEN INTERVAL 27 DAY PRECEDING AND CURRENT ROW) AS rolling_28d
FROM daily
"""

COUNTY_DAILY_DENSE_SERIES_SQL = f"""
WITH {_DAILY_SQL},
spans AS (SELECT cg, shown, min(incident_date) AS lo, max(incident_date) AS hi FROM daily GROUP BY cg, shown),
cal AS (SELECT cg, shown, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS incident_date FROM spans)
SELECT cal.shown AS incident_county, cal.incident_date, coalesce(daily.incidents, 0) AS incidents
FROM cal LEFT JOIN daily USING (cg, incident_date)
"""

MONTHLY_CHANGE_BY_COUNTY_SQL = f"""
WITH {SILVER_SQL},
grouped AS (SELECT *, {spark_upper('incident_county')} AS cg, CAST(date_trunc('month', incident_date) AS DATE) AS month FROM silver),
named AS (SELECT *, arg_min(incident_county, silver_id) OVER (PARTITION BY cg) AS shown FROM grouped),
monthly AS (SELECT cg, shown, month, count(*) AS incidents FROM named GROUP BY cg, shown, month)
SELECT a.shown AS incident_county, a.month, a.incidents, coalesce(b.incidents, 0) AS previous,
       a.incidents - coalesce(b.incidents, 0) AS change
FROM monthly a LEFT JOIN monthly b ON a.cg = b.cg AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

TOP_COMPLAINTS_PER_COUNTY_SQL = f"""
WITH {SILVER_SQL},
counties AS (SELECT {spark_upper('incident_county')} AS cg, arg_min(incident_county, silver_id) AS shown FROM silver GROUP BY 1),
grouped AS (SELECT *, {spark_upper('incident_county')} AS cg, {spark_upper('chief_complaint_dispatch')} AS pg FROM silver
            WHERE chief_complaint_dispatch IS NOT NULL),
named AS (SELECT g.*, c.shown, arg_min(chief_complaint_dispatch, silver_id) OVER (PARTITION BY pg) AS cshown
          FROM grouped g JOIN counties c USING (cg)),
cells AS (SELECT cg, shown, pg, cshown, count(*) AS incidents FROM named GROUP BY cg, shown, pg, cshown),
ranked AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY cg ORDER BY incidents DESC) AS INTEGER) AS rank FROM cells)
SELECT shown AS incident_county, cshown AS chief_complaint_dispatch, incidents, rank FROM ranked WHERE rank <= 5
"""

PROVIDER_RESPONSE_RANKING_SQL = f"""
WITH {SILVER_SQL},
counties AS (SELECT {spark_upper('incident_county')} AS cg, arg_min(incident_county, silver_id) AS shown FROM silver GROUP BY 1),
cells AS (
  SELECT {spark_upper('incident_county')} AS cg, {spark_upper('provider_type_structure')} AS provider_type_structure,
         {spark_upper('provider_type_service')} AS provider_type_service, count(*) AS encounters,
         CAST(quantile_disc(provider_to_scene_mins, 0.5) AS INTEGER) AS median_mins
  FROM silver WHERE provider_to_scene_mins IS NOT NULL GROUP BY 1, 2, 3)
SELECT c.shown AS incident_county, provider_type_structure, provider_type_service, encounters, median_mins,
       CAST(rank() OVER (PARTITION BY cg ORDER BY median_mins) AS INTEGER) AS rank
FROM cells JOIN counties c USING (cg)
"""

RESPONSE_TIME_SLA_BY_COUNTY_SQL = f"""
WITH {SILVER_SQL},
counties AS (SELECT {spark_upper('incident_county')} AS cg, arg_min(incident_county, silver_id) AS shown FROM silver GROUP BY 1),
cells AS (
  SELECT {spark_upper('incident_county')} AS cg, CAST(date_trunc('month', incident_date) AS DATE) AS month, count(*) AS encounters,
         count(*) FILTER (WHERE provider_to_scene_mins <= 8) AS within_threshold
  FROM silver WHERE provider_to_scene_mins IS NOT NULL GROUP BY 1, 2)
SELECT c.shown AS incident_county, month, encounters, within_threshold, within_threshold / encounters AS share_within
FROM cells JOIN counties c USING (cg)
"""


def peak_encounters_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per county and day, the most encounters in progress at once: how many units must be on duty."""
    milestones = ("unit_arrived_on_scene_dttm", "unit_arrived_to_patient_dttm", "unit_left_scene_dttm", "patient_arrived_destination_dttm")
    return rep.peak_in_progress(silver(spark, folder), "unit_notified_by_dispatch_dttm", milestones)

MONTHLY_TOTAL_REVISIONS_SQL = f"""
WITH {SILVER_SQL},
runs AS (SELECT run_id, CAST(row_number() OVER (ORDER BY min(bronze_id)) AS INTEGER) AS load_number FROM ems_raw GROUP BY run_id),
added AS (SELECT CAST(date_trunc('month', incident_date) AS DATE) AS incident_month, run_id, count(*) AS n FROM silver GROUP BY ALL),
firsts AS (SELECT incident_month, min(load_number) AS first, sum(n) AS total FROM added JOIN runs USING (run_id) GROUP BY 1),
every AS (SELECT incident_month, run_id, load_number, CAST(coalesce(n, 0) AS BIGINT) AS n, total
          FROM firsts JOIN runs ON load_number >= first LEFT JOIN added USING (incident_month, run_id))
SELECT incident_month, run_id, load_number, n AS incidents_added,
       CAST(sum(n) OVER (PARTITION BY incident_month ORDER BY load_number) AS BIGINT) AS incidents_known,
       CAST(sum(n) OVER (PARTITION BY incident_month ORDER BY load_number) AS DOUBLE) / total AS share_of_latest
FROM every
"""
