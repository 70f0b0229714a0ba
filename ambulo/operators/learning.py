"""Models over clean encounters, trained with Spark ML (JVM-side, distributed).

Rows are split into training and held-out sets by a hash of the silver id, so
the split is reproducible and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambulo.session import checkpoint_root, fresh_dir


def held_out(df: DataFrame, id_col: str, fraction_pct: int = 20) -> F.Column:
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(100)) < fraction_pct


def fit_and_score(rows: DataFrame, features: Sequence[str], estimator) -> DataFrame:
    """Fit on the training rows and score the held-out ones.

    The narrow feature rows are checkpointed first: each fitting pass then reads
    them instead of deriving silver again, and plans stay small. The fitted
    model is saved and loaded before it scores: one that has just been fitted
    holds on to the session, which cannot be sent to tasks once the session has
    observed a metric.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    test = held_out(rows, "silver_id")
    path = fresh_dir(rows.sparkSession, "fitted-model")
    categorical_pipeline(features, estimator).fit(rows.filter(~test)).save(path)
    return PipelineModel.load(path).transform(rows.filter(test))


def categorical_pipeline(cols: Sequence[str], estimator, buckets: int = 1 << 14) -> Pipeline:
    """Hash each column's values to indicator features, so that no list of values is gathered however many there are."""
    return Pipeline(stages=[FeatureHasher(inputCols=list(cols), outputCol="features", numFeatures=buckets), estimator])


def naloxone_classifier(clean: DataFrame) -> DataFrame:
    """Held-out predictions of naloxone use (flag Y) from complaint, symptom,
    impression, county and hour, by a logistic regression."""
    feats = ["complaint", "symptom", "impression", "county", "hour"]
    rows = clean.filter(F.col("naloxone_given_flg").isNotNull()).select(
        "silver_id",
        (F.col("naloxone_given_flg") == "Y").cast("double").alias("label"),
        F.upper("chief_complaint_dispatch").alias("complaint"),
        F.upper("primary_symptom").alias("symptom"),
        F.upper("provider_impression_primary").alias("impression"),
        F.upper("incident_county").alias("county"),
        F.hour("incident_dttm").cast("string").alias("hour"),
    ).fillna("(none)", subset=feats)
    return fit_and_score(rows, feats, LogisticRegression(maxIter=50, regParam=0.01)).select(
        "silver_id",
        F.col("label").cast("int").alias("naloxone_given"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("predicted"),
    )


def transport_regression(clean: DataFrame) -> DataFrame:
    """Held-out predictions of minutes to destination from county, provider,
    destination type and hour, by a linear regression on hashed features."""
    feats = ["county", "provider", "destination", "hour"]
    rows = clean.filter(F.col("provider_to_destination_mins").isNotNull()).select(
        "silver_id",
        F.col("provider_to_destination_mins").cast("double").alias("label"),
        F.upper("incident_county").alias("county"),
        F.nullif(F.upper(F.concat_ws("|", "provider_type_structure", "provider_type_service", "provider_type_service_level")), F.lit("")).alias("provider"),
        F.upper("destination_type").alias("destination"),
        F.hour("incident_dttm").cast("string").alias("hour"),
    ).fillna("(none)", subset=feats)
    return fit_and_score(rows, feats, LinearRegression(maxIter=50, regParam=0.1)).select(
        "silver_id", F.col("label").alias("actual_mins"), F.col("prediction").alias("predicted_mins")
    )


def weekday_forecast(daily: DataFrame, horizon: int = 28, half_life_days: int = 28) -> DataFrame:
    """The ``horizon`` days after the last date of all series: per series, the mean of the same weekday.

    All days count, zeros included; a day's weight halves every ``half_life_days``.
    """
    last = daily.agg(F.max("incident_date").alias("last_date"))
    weight = F.pow(F.lit(0.5), F.date_diff("last_date", "incident_date") / F.lit(half_life_days))
    weighed = daily.join(F.broadcast(last), F.lit(True)).withColumn("weight", weight)
    by_weekday = weighed.groupBy("incident_county", F.dayofweek("incident_date").alias("weekday")).agg(
        (F.sum(F.col("weight") * F.col("incidents")) / F.sum("weight")).alias("forecast")
    )
    days = F.explode(F.sequence(F.date_add("last_date", 1), F.date_add("last_date", horizon))).alias("forecast_date")
    future = daily.select("incident_county").distinct().join(F.broadcast(last.select(days)), F.lit(True))
    return (
        future.withColumn("weekday", F.dayofweek("forecast_date"))
        .join(by_weekday, ["incident_county", "weekday"], "left")
        .select("incident_county", "forecast_date", F.coalesce("forecast", F.lit(0.0)).alias("forecast"))
    )


def complaint_clusters(clean: DataFrame, k: int = 8, buckets: int = 1 << 12, seed: int = 7) -> DataFrame:
    """Cluster dispatch complaints by the mix of impressions and symptoms they lead to.

    Outcome terms are counted per complaint (an aggregate, combined map-side).
    Each complaint's terms, every one of them, repeated by their hundredths of
    its outcomes, are hashed to a sparse vector and clustered with k-means.
    """
    terms = clean.select(
        F.upper("chief_complaint_dispatch").alias("complaint"),
        F.explode(
            F.array(F.concat(F.lit("I:"), F.upper("provider_impression_primary")), F.concat(F.lit("S:"), F.upper("primary_symptom")))
        ).alias("term"),
    ).filter(F.col("complaint").isNotNull() & F.col("term").isNotNull())
    counts = terms.groupBy("complaint", "term").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("complaint").agg(F.sum("n").alias("encounters"))
    repeated = F.array_repeat("term", F.ceil(100 * F.col("n") / F.col("encounters")).cast("int"))
    mixes = counts.join(totals, "complaint").groupBy("complaint", "encounters").agg(F.flatten(F.collect_list(repeated)).alias("terms"))
    checkpoint_root(clean.sparkSession)
    mixes = HashingTF(inputCol="terms", outputCol="features", numFeatures=buckets).transform(mixes).checkpoint(eager=True)
    model = KMeans(k=max(2, k), seed=seed).fit(mixes)
    return model.transform(mixes).select("complaint", F.col("prediction").alias("cluster"), "encounters")
