"""Learning jobs judged on held-out rows and on the shape of their output."""

from datetime import timedelta

from pyspark.sql import functions as F

from ambulo.operators import reports
from ambulo.operators.bronze import count_loaded
from ambulo.plans import models
from ambulo.plans.inputs import silver


def test_classifier_beats_chance_on_held_out_rows(spark, medium):
    rows = [(r["probability"], r["naloxone_given"]) for r in models.naloxone_use_classifier(spark, medium).collect()]
    pos = [p for p, y in rows if y == 1]
    neg = [p for p, y in rows if y == 0]
    # rank-based AUC: the chance a random positive scores above a random negative
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert wins / (len(pos) * len(neg)) > 0.7


def test_models_score_after_a_metric_was_observed(spark, small):
    counted, observed = count_loaded(spark.range(5))
    assert counted.count() == observed.get["rows"] == 5
    assert models.naloxone_use_classifier(spark, small).count() > 0


def test_regression_beats_the_mean_on_held_out_rows(spark, medium):
    scored = models.transport_time_regression(spark, medium)
    mean = scored.agg(F.avg("actual_mins")).first()[0]
    row = scored.agg(
        F.avg((F.col("actual_mins") - F.col("predicted_mins")) ** 2).alias("model"),
        F.avg((F.col("actual_mins") - F.lit(mean)) ** 2).alias("mean"),
    ).first()
    assert row["model"] < row["mean"]


def test_forecast_covers_28_days_after_the_last_date(spark, small):
    fc = models.daily_volume_forecast(spark, small)
    last = {r["incident_county"]: r["d"] for r in reports.dense_daily_series(silver(spark, small)).groupBy("incident_county").agg(F.max("incident_date").alias("d")).collect()}
    got = {}
    for r in fc.collect():
        got.setdefault(r["incident_county"], []).append(r["forecast_date"])
        assert r["forecast"] >= 0
    assert set(got) == set(last)
    for county, dates in got.items():
        assert sorted(dates) == [max(last.values()) + timedelta(days=i) for i in range(1, 29)]


def test_every_complaint_gets_one_cluster(spark, small):
    clusters = models.complaint_impression_clusters(spark, small)
    complaints = silver(spark, small).filter(F.col("chief_complaint_dispatch").isNotNull()).select(F.upper("chief_complaint_dispatch")).distinct().count()
    assert clusters.count() == complaints == clusters.select("complaint").distinct().count()
    assert clusters.agg(F.min("cluster"), F.max("cluster")).first() in [(0, c) for c in range(8)]
