"""Learning jobs over clean encounters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ambulo.operators import learning, reports
from ambulo.plans.inputs import incidents


def naloxone_use_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of naloxone use from complaint, symptom, impression, county and hour."""
    return learning.naloxone_classifier(incidents(spark, folder))


def transport_time_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out predictions of minutes to destination."""
    return learning.transport_regression(incidents(spark, folder))


def daily_volume_forecast(spark: SparkSession, folder: str, horizon: int = 28) -> DataFrame:
    """Incident forecast for the next 28 days per county from its dense daily series."""
    return learning.weekday_forecast(reports.dense_daily_series(incidents(spark, folder)), horizon)


def complaint_impression_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Dispatch complaints clustered by the impressions and symptoms they lead to."""
    return learning.complaint_clusters(incidents(spark, folder))
