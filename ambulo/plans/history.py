"""Jobs on history: provider versions, as-of lookups, edit chains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ambulo import spec
from ambulo.operators import dimensions as dims
from ambulo.operators import edits, history
from ambulo.operators import silver as silver_ops
from ambulo.plans.inputs import bronze, incidents, table
from ambulo.session import stored


def provider_scd2_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 provider versions keyed by structure and service, tracking service level."""
    return history.scd2_versions(
        incidents(spark, folder),
        ["provider_type_structure", "provider_type_service"],
        "provider_type_service_level",
        "incident_dttm",
        "silver_id",
        "incident_date",
    )


def provider_version_asof_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean encounter with the provider version in effect on its incident date."""
    provider = table(spark, folder, "provider_dim")
    fallback = dims.unknown_keys({"provider": provider.withColumnRenamed("provider_key", "key")})["provider"]
    attrs = spec.DIMENSION_BY_NAME["provider"].attributes
    return history.asof_lookup(incidents(spark, folder), provider, attrs, "provider_key", "incident_date", "silver_id", fallback)


def edited_record_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Clean records differing from an earlier clean record in exactly one raw column."""
    return _silver_edits(spark, folder)


def encounter_link_components(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of one-column edits, labelled by their smallest silver id."""
    pairs = stored(_silver_edits(spark, folder).select("silver_id", "earlier_silver_id"), "pairs")
    comps = edits.connected_components(pairs, "silver_id", "earlier_silver_id")
    return comps.select(F.col("vertex").alias("silver_id"), "component_id")


def _silver_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Edit pairs of silver, by the raw values of its rows in bronze.

    One pass over bronze finds what decides which rows are in silver, and the
    digests of their values; the values themselves stay where they lie.
    """
    landed = silver_ops.spread(bronze(spark, folder))
    lines = silver_ops.classify_narrow(landed.withColumn("halves", edits.half_digests(spec.RAW_COLUMNS)), ("run_id", "halves"))
    valid = lines.filter(F.col("error_type").isNull()).select(
        F.col("bronze_id").alias("silver_id"), F.xxhash64("run_id").alias("run_id"), F.unhex("record_hash").alias("record_hash"), "halves"
    )
    silver = silver_ops.drop_known_records(stored(valid, "digests"), None)
    return edits.edit_pairs(landed.withColumnRenamed("bronze_id", "silver_id"), spec.RAW_COLUMNS, halves=silver)
