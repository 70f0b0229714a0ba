"""Gold jobs: dimensions, fact and checks built from silver."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulo import spec
from ambulo.functions.dates import date_from_key
from ambulo.operators import dimensions as dims
from ambulo.operators import facts as fact_ops
from ambulo.operators import integrity
from ambulo.plans.inputs import silver, table
from ambulo.plans.silver_sql import SILVER_SQL, spark_upper
from ambulo.session import stored



@dataclass
class Star:
    members: dict[str, DataFrame]
    unknown: dict[str, int]
    dates: DataFrame
    fact: DataFrame


def start_members(spark: SparkSession, name: str, existing: DataFrame | None) -> DataFrame:
    """A dimension's starting members: the given table, or only the unknown member."""
    d = spec.DIMENSION_BY_NAME[name]
    extra = dims.provider_defaults() if d.kind == "current" else None
    if existing is None:
        return dims.empty_dimension(spark, d.key, d.attributes, extra)
    seeded, _ = dims.seed_unknown(existing, d.key, d.attributes, extra)
    return seeded


def stacked_values(clean: DataFrame, names: list[str]) -> DataFrame:
    """Every dimension's attribute tuples from silver, stacked into one frame:
    (dimension, __a0, __a1, __a2, __o) with the order (silver id, role)."""
    entries = []
    for name in names:
        d = spec.DIMENSION_BY_NAME[name]
        for role, sources in enumerate(d.roles.values()) if d.kind == "shared" else [(0, next(iter(d.roles.values())))]:
            cols = ([sources[0]] if d.kind == "shared" else list(sources))
            padded = [F.col(c) for c in cols] + [F.lit(None).cast("string")] * (dims.WIDTH - len(cols))
            entries.append(
                F.struct(
                    F.lit(name).alias("dimension"),
                    *[p.alias(f"__a{i}") for i, p in enumerate(padded)],
                    F.struct(F.col("silver_id"), F.lit(role).alias("role")).alias("__o"),
                )
            )
    return clean.select(F.explode(F.array(*entries)).alias("__v")).select("__v.*")


def merge_dimensions(spark: SparkSession, clean: DataFrame, starts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All named dimensions merged with silver in one pass (see ``dims.merge_many``)."""
    spec_starts = {
        name: (members, spec.DIMENSION_BY_NAME[name].key, spec.DIMENSION_BY_NAME[name].attributes, spec.DIMENSION_BY_NAME[name].kind == "current")
        for name, members in starts.items()
    }
    new = dims.merge_many(stacked_values(clean, list(starts)), spec_starts)
    merged = {}
    for name, members in starts.items():
        d = spec.DIMENSION_BY_NAME[name]
        extra = dims.provider_defaults() if d.kind == "current" else {}
        add = new.filter(F.col("dimension") == F.lit(name)).select(
            F.col("__key").alias(d.key),
            *[F.col(f"__a{i}").alias(a) for i, a in enumerate(d.attributes)],
            *[v.alias(k) for k, v in extra.items()],
            F.lit(0).alias("unknown_flag"),
        )
        merged[name] = members.unionByName(add.select(*members.columns))
    return merged


def build_star(
    spark: SparkSession,
    clean: DataFrame,
    given: dict[str, DataFrame],
    materialized: bool = False,
) -> Star:
    """All gold tables for ``clean`` starting from the given dimensions, by name.

    A dimension that is not given starts with its unknown member alone.

    Silver is stored once (it feeds several plans); all six dimensions
    are merged in one pass over it, and the new members are checkpointed so
    the fact sees exactly the keys that are written.
    """
    if not materialized:
        clean = stored(clean, "silver")
    found = dims.unknown_keys({name: members.withColumnRenamed(spec.DIMENSION_BY_NAME[name].key, "key") for name, members in given.items()})
    starts = {d.name: given[d.name] if d.name in found else start_members(spark, d.name, given.get(d.name)) for d in spec.DIMENSIONS}
    members = merge_dimensions(spark, clean, starts)
    unknown = {name: found.get(name, dims.UNKNOWN_KEY) for name in members}
    dates = dims.load_date_dim(clean, list(spec.TIMESTAMP_COLUMNS.values()))
    fact = fact_ops.resolve_keys(clean, members, unknown)
    return Star(members, unknown, dates, fact)


def given_dimensions(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"county": table(spark, folder, "county_dim"), "provider": table(spark, folder, "provider_dim")}


def _star(spark: SparkSession, folder: str) -> Star:
    return build_star(spark, silver(spark, folder), given_dimensions(spark, folder))


# ------------------------------------------------------------------ jobs


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar rows for every date seen in any of silver's six event times."""
    return dims.load_date_dim(silver(spark, folder), list(spec.TIMESTAMP_COLUMNS.values()))


def _single_dimension(spark: SparkSession, folder: str, name: str, given: str | None = None) -> DataFrame:
    existing = table(spark, folder, given) if given else None
    start = start_members(spark, name, existing)
    return merge_dimensions(spark, silver(spark, folder), {name: start})[name]


def county_dimension_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The county dimension plus counties seen in silver, with new keys after the existing ones."""
    return _single_dimension(spark, folder, "county", "county_dim")


def destination_type_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The destination-type dimension built from silver."""
    return _single_dimension(spark, folder, "destination_type")


def complaint_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The (dispatch complaint, anatomic location) dimension built from silver."""
    return _single_dimension(spark, folder, "complaint")


def symptom_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The (primary symptom, primary impression) dimension built from silver."""
    return _single_dimension(spark, folder, "symptom")


def provider_dimension_current(spark: SparkSession, folder: str) -> DataFrame:
    """The provider dimension plus provider triples matching no current member."""
    return _single_dimension(spark, folder, "provider", "provider_dim")


def disposition_dimension_shared(spark: SparkSession, folder: str) -> DataFrame:
    """One disposition dimension fed by both disposition columns."""
    return _single_dimension(spark, folder, "disposition")


def seed_unknown_members(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-date dimension, its unknown member's key and whether it had to be added."""
    given = given_dimensions(spark, folder)
    rows = None
    for d in spec.DIMENSIONS:
        if d.name in given:
            found = given[d.name].agg(F.min(F.when(F.col("unknown_flag") == 1, F.col(d.key))).alias("k"))
            row = found.select(
                F.lit(d.name).alias("dimension"),
                F.coalesce("k", F.lit(1)).cast("int").alias("unknown_key"),
                F.col("k").isNull().alias("added"),
            )
        else:
            row = spark.range(1).select(
                F.lit(d.name).alias("dimension"), F.lit(1).alias("unknown_key"), F.lit(True).alias("added")
            )
        rows = row if rows is None else rows.unionByName(row)
    return rows


def dimension_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary or natural keys in the county and provider dimensions."""
    county = table(spark, folder, "county_dim")
    provider = table(spark, folder, "provider_dim")
    attrs = spec.DIMENSION_BY_NAME["provider"].attributes
    checks = [
        integrity.duplicate_keys(county, F.col("county_key"), "county", "primary"),
        integrity.duplicate_keys(county, F.upper("county_name"), "county", "natural"),
        integrity.duplicate_keys(provider, F.col("provider_key"), "provider", "primary"),
        integrity.duplicate_keys(provider, integrity.natural_key(attrs, [F.col("is_current")]), "provider", "natural"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


#: The dimension that each of the fact's 13 key columns points to.
KEY_ROLES = {role: d.name for d in spec.DIMENSIONS for role in d.roles} | dict.fromkeys(spec.DATE_ROLES, "date")


def fact_references(members: dict[str, DataFrame], dates: DataFrame) -> dict[str, DataFrame]:
    """The valid keys of each of the fact's 13 key columns."""
    references = {role: members[d.name].select(d.key) for d in spec.DIMENSIONS for role in d.roles}
    return references | {role: dates.select("date_key") for role in spec.DATE_ROLES}


def unique_keys() -> dict[str, dict[str, F.Column]]:
    """The primary and natural key of each dimension, dates included."""
    keys = {"date": {"primary": F.col("date_key"), "natural": F.col("full_date")}}
    for d in spec.DIMENSIONS:
        live = [F.col("is_current")] if d.kind == "current" else []
        keys[d.name] = {"primary": F.col(d.key), "natural": integrity.natural_key(d.attributes, live)}
    return keys


def fact_orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose dimension or date keys point at no member."""
    star = _star(spark, folder)
    references = fact_references(star.members, star.dates)
    return integrity.orphan_keys(stored(star.fact.select("encounter_key", *references), "fact"), "encounter_key", references)


def unknown_member_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of fact rows resolving to the unknown member, per dimension key column."""
    star = _star(spark, folder)
    roles = [(role, star.unknown[d.name]) for d in spec.DIMENSIONS for role in d.roles]
    agg = star.fact.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(role) == F.lit(k)).alias(role) for role, k in roles],
    )
    stacked = agg.select(
        "rows",
        F.explode(F.array(*[F.struct(F.lit(r).alias("key_name"), F.col(r).alias("unknown_rows")) for r, _ in roles])).alias("s"),
    )
    return stacked.select(
        "s.key_name",
        "s.unknown_rows",
        "rows",
        F.try_divide(F.col("s.unknown_rows").cast("double"), F.col("rows")).alias("share"),
    )


def role_attributes() -> dict[str, tuple[str, str, str]]:
    """For each role a report can group by: the fact's key column, its dimension, and the attribute (dates: the day)."""
    roles = {}
    for d in spec.DIMENSIONS:
        for key, sources in d.roles.items():
            names = sources if d.kind == "shared" or d.name == "destination_type" else d.attributes
            roles |= {name: (key, d.name, attribute) for name, attribute in zip(names, d.attributes)}
    return roles | {key.removesuffix("_key"): (key, "date", "") for key in spec.DATE_ROLES}


def report_by_role(star: Star, roles: Sequence[str], ignore_case: bool = True) -> DataFrame:
    """Response and transport times and flag counts for every value of the given roles (see :func:`role_attributes`).

    Facts are summed up by key within each task, so names are looked up for the
    few keys and not for the facts, and the unknown member gives UNKNOWN.
    """
    found = {role: role_attributes()[role] for role in roles}
    keys = {key: name for key, name, _ in found.values()}
    minutes = {"scene": "provider_to_scene_mins", "destination": "provider_to_destination_mins"}
    stacked = star.fact.select(
        F.explode(F.array(*[F.struct(F.lit(k).alias("key_column"), F.col(k).cast("int").alias("key")) for k in keys])).alias("k"),
        *[F.col(c).cast("bigint").alias(name) for name, c in minutes.items()], "injury_flg", "naloxone_given_flg",
    )
    sums = [F.count(F.lit(1)).alias("encounters"), *[f(name).alias(f"{name}_{f.__name__}") for name in minutes for f in (F.sum, F.count)]]
    flags = [F.count_if(F.col(c) == "Y").alias(name) for name, c in (("injuries", "injury_flg"), ("naloxone", "naloxone_given_flg"))]
    by_key = stacked.groupBy("k.key_column", "k.key").agg(*sums, *flags)

    def named(name: str) -> DataFrame:
        """The roles and values that a dimension's keys stand for."""
        own = [(role, key, attribute) for role, (key, of, attribute) in found.items() if of == name]
        text = lambda attribute: F.upper(attribute) if ignore_case else F.col(attribute)
        values = [F.struct(F.lit(key).alias("key_column"), F.lit(role).alias("role"), text(attribute).alias("value")) for role, key, attribute in own]
        return star.members[name].select(F.col(spec.DIMENSION_BY_NAME[name].key).alias("key"), F.explode(F.array(*values)).alias("v")).select("key", "v.*")

    parts = []
    if names := [named(name) for name in dict.fromkeys(keys.values()) if name != "date"]:
        parts.append(by_key.join(reduce(DataFrame.unionByName, names), ["key_column", "key"]))
    if days := [F.lit(x) for role, (key, name, _) in found.items() if name == "date" for x in (key, role)]:
        role = F.try_element_at(F.create_map(*days), F.col("key_column"))
        parts.append(by_key.withColumns({"role": role, "value": date_from_key("key").cast("string")}).filter("role is not null"))
    mean = lambda name: F.try_divide(F.sum(f"{name}_sum").cast("double"), F.sum(f"{name}_count")).alias(f"avg_{name}_mins")
    return reduce(DataFrame.unionByName, parts).groupBy("role", "value").agg(
        F.sum("encounters").alias("encounters"), *map(mean, minutes), F.sum("injuries").alias("injuries"), F.sum("naloxone").alias("naloxone")
    )


def star_report_all_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Response times and flag counts for every value of every role, the two dispositions apart."""
    star = _star(spark, folder)
    return report_by_role(replace(star, fact=stored(star.fact, "fact")), list(role_attributes()))


def star_response_report(spark: SparkSession, folder: str, by: str = "county_name") -> DataFrame:
    """Response and transport times and flag counts by a dimension attribute or a date role.

    ``by`` is one of :func:`role_attributes`, for example ``county_name``,
    ``disposition_hospital`` or ``incident_date``, or else the name of an
    attribute or date key, which stands for its first role.
    """
    roles = role_attributes()
    by = by if by in roles else next(role for role, (key, _, attribute) in roles.items() if by in (key, attribute))
    return report_by_role(_star(spark, folder), [by], ignore_case=False).drop("role").withColumnRenamed("value", "group_value")


def summary_fact_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summary totals (summed over runs) against fact counts per date and county group."""
    from ambulo.operators import summary

    clean = stored(silver(spark, folder), "silver")
    star = build_star(spark, clean, given_dimensions(spark, folder), materialized=True)
    per_run = summary.daily_summary(clean, by_run=True)
    sums = per_run.groupBy("incident_date", F.upper("incident_county").alias("county_group")).agg(
        F.sum("total_incidents").alias("summary_total")
    )
    counties = star.members["county"].select("county_key", F.upper("county_name").alias("county_group"))
    facts = (
        star.fact.join(counties, "county_key", "left")
        .groupBy(date_from_key("incident_date_key").alias("incident_date"), "county_group")
        .agg(F.count(F.lit(1)).alias("fact_total"))
    )
    both = sums.join(facts, ["incident_date", "county_group"], "full_outer")
    return both.select(
        "incident_date",
        "county_group",
        F.coalesce("summary_total", F.lit(0)).cast("bigint").alias("summary_total"),
        F.coalesce("fact_total", F.lit(0)).cast("bigint").alias("fact_total"),
    ).withColumn("difference", F.col("summary_total") - F.col("fact_total"))


# DuckDB statement of the date dimension, over the input tables registered as views.
DATE_DIMENSION_SQL = f"""
WITH {SILVER_SQL},
dates AS (
  SELECT DISTINCT d AS full_date FROM (
    SELECT unnest([CAST(incident_dttm AS DATE), CAST(unit_notified_by_dispatch_dttm AS DATE), CAST(unit_arrived_on_scene_dttm AS DATE),
                   CAST(unit_arrived_to_patient_dttm AS DATE), CAST(unit_left_scene_dttm AS DATE), CAST(patient_arrived_destination_dttm AS DATE)]) AS d
    FROM silver) WHERE d IS NOT NULL)
SELECT CAST(year(full_date) * 10000 + month(full_date) * 100 + day(full_date) AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter, CAST(month(full_date) AS INTEGER) AS month,
       CAST(day(full_date) AS INTEGER) AS day, CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week,
       dayname(full_date) AS day_name, monthname(full_date) AS month_name, dayofweek(full_date) IN (0, 6) AS is_weekend
FROM dates
"""


def _k(c: str) -> str:
    return f"coalesce({spark_upper(c)}, '')"


COUNTY_DIMENSION_MERGE_SQL = f"""
WITH {SILVER_SQL},
cands AS (SELECT {_k('incident_county')} AS k, arg_min(incident_county, silver_id) AS name FROM silver GROUP BY 1),
new AS (SELECT * FROM cands WHERE k NOT IN (SELECT {_k('county_name')} FROM county_dim))
SELECT county_key, county_name, unknown_flag FROM county_dim
UNION ALL
SELECT CAST((SELECT max(county_key) FROM county_dim) + row_number() OVER (ORDER BY k) AS INTEGER), name, 0 FROM new
"""

DESTINATION_TYPE_DIMENSION_SQL = f"""
WITH {SILVER_SQL},
cands AS (SELECT {_k('destination_type')} AS k, arg_min(destination_type, silver_id) AS name FROM silver
          WHERE destination_type IS NOT NULL GROUP BY 1)
SELECT 1 AS destination_type_key, 'UNKNOWN' AS destination_type_name, 1 AS unknown_flag
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY k) AS INTEGER), name, 0 FROM cands WHERE k <> 'UNKNOWN'
"""


def _pair_dimension_sql(key: str, a: str, b: str) -> str:
    return f"""
WITH {SILVER_SQL},
cands AS (SELECT {_k(a)} AS k1, {_k(b)} AS k2, arg_min({{'a': {a}, 'b': {b}}}, silver_id) AS m FROM silver
          WHERE {a} IS NOT NULL OR {b} IS NOT NULL GROUP BY 1, 2)
SELECT 1 AS {key}, 'UNKNOWN' AS {a}, 'UNKNOWN' AS {b}, 1 AS unknown_flag
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY k1, k2) AS INTEGER), m.a, m.b, 0 FROM cands
WHERE NOT (k1 = 'UNKNOWN' AND k2 = 'UNKNOWN')
"""


COMPLAINT_DIMENSION_SQL = _pair_dimension_sql("complaint_key", "chief_complaint_dispatch", "chief_complaint_anatomic_loc")
SYMPTOM_DIMENSION_SQL = _pair_dimension_sql("symptom_key", "primary_symptom", "provider_impression_primary")

PROVIDER_DIMENSION_CURRENT_SQL = f"""
WITH {SILVER_SQL},
cands AS (
  SELECT {_k('provider_type_structure')} AS k1, {_k('provider_type_service')} AS k2, {_k('provider_type_service_level')} AS k3,
         arg_min({{'a': provider_type_structure, 'b': provider_type_service, 'c': provider_type_service_level}}, silver_id) AS m
  FROM silver
  WHERE provider_type_structure IS NOT NULL OR provider_type_service IS NOT NULL OR provider_type_service_level IS NOT NULL
  GROUP BY 1, 2, 3),
live AS (SELECT DISTINCT {_k('provider_type_structure')} AS k1, {_k('provider_type_service')} AS k2,
                {_k('provider_type_service_level')} AS k3 FROM provider_dim WHERE is_current),
new AS (SELECT c.* FROM cands c ANTI JOIN live l ON c.k1 = l.k1 AND c.k2 = l.k2 AND c.k3 = l.k3)
SELECT provider_key, provider_type_structure, provider_type_service, provider_type_service_level,
       effective_start, effective_end, is_current, unknown_flag FROM provider_dim
UNION ALL
SELECT CAST((SELECT max(provider_key) FROM provider_dim) + row_number() OVER (ORDER BY k1, k2, k3) AS INTEGER),
       m.a, m.b, m.c, DATE '1900-01-01', DATE '9999-12-31', true, 0 FROM new
"""

DISPOSITION_DIMENSION_SHARED_SQL = f"""
WITH {SILVER_SQL},
vals AS (SELECT silver_id, 0 AS role, disposition_ed AS v FROM silver UNION ALL SELECT silver_id, 1, disposition_hospital FROM silver),
cands AS (SELECT {_k('v')} AS k, arg_min(v, (silver_id, role)) AS name FROM vals WHERE v IS NOT NULL GROUP BY 1)
SELECT 1 AS disposition_key, 'UNKNOWN' AS disposition_name, 1 AS unknown_flag
UNION ALL
SELECT CAST(1 + row_number() OVER (ORDER BY k) AS INTEGER), name, 0 FROM cands WHERE k <> 'UNKNOWN'
"""
