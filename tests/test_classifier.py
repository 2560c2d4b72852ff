"""Anomaly classifier: split properties, training guard, and the quality bounds of the model."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orefleet.operators import classifier
from orefleet.plans import queries
from orefleet.sources.tables import read_table
from tests.oracle import assert_same


def test_split_is_repeatable_and_about_one_fifth(spark, medium):
    readings = read_table(spark, medium, "sensor_data")
    a = classifier.split_labels(readings)
    b = classifier.split_labels(readings.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0
    share = a.filter("split = 'test'").count() / a.count()
    assert abs(share - 0.2) <= 0.01
    alerts = a.join(readings.filter("alert_label IS NULL OR alert_label <> 'Normal'"), "id")
    assert abs(alerts.filter("split = 'test'").count() / alerts.count() - 0.2) <= 0.05


def test_training_features_match_sql(spark, medium):
    assert_same(queries.training_features(spark, medium), classifier.TRAINING_FEATURES_SQL, medium)


def test_refuses_fewer_than_100_readings(spark, small):
    readings = read_table(spark, small, "sensor_data").orderBy("id").limit(99)
    machines = read_table(spark, small, "machines")
    with pytest.raises(classifier.TooFewReadings):
        classifier.require_readings(readings)
    assert classifier.classifier_accuracy(readings, machines).count() == 0
    assert classifier.score_readings(readings, machines).count() == 0
    # The split leaves fewer than 100 of these to train on, which is enough.
    exactly = read_table(spark, small, "sensor_data").orderBy("id").limit(100)
    assert classifier.classifier_accuracy(exactly, machines).count() == 1
    assert classifier.score_readings(exactly, machines).count() == 100


def test_model_quality(spark, medium):
    acc = queries.classifier_accuracy(spark, medium).collect()[0]
    assert acc.accuracy >= acc.majority_rate - 0.01
    assert acc.train_rows + acc.test_rows == read_table(spark, medium, "sensor_data").count()
    scored = queries.score_readings(spark, medium).join(
        read_table(spark, medium, "sensor_data").select("id", "alert_label"), "id"
    )
    normal = scored.filter("alert_label = 'Normal'").agg(
        F.avg("prediction").alias("flagged"), F.avg("probability").alias("p")).collect()[0]
    faults = scored.filter(F.col("alert_label").isin(*classifier.VISIBLE_FAULTS)).agg(
        F.avg("prediction").alias("flagged"), F.avg("probability").alias("p")).collect()[0]
    assert normal.flagged <= 0.02
    assert faults.flagged >= 10 * normal.flagged and faults.flagged > 0
    assert faults.p > normal.p
    assert scored.filter("probability < 0 OR probability > 1").count() == 0


def test_prediction_summary_matches_sql(spark, medium):
    assert_same(queries.prediction_summary(spark, medium), classifier.PREDICTION_SUMMARY_SQL, medium)


def test_label_and_feature_columns(spark, small):
    readings = read_table(spark, small, "sensor_data")
    machines = read_table(spark, small, "machines")
    df = classifier.with_features(classifier.with_label(classifier.with_elevation(readings, machines)))
    row = df.filter("alert_label = 'Normal'").select("label", "features").first()
    assert row.label == 0.0 and len(row.features) == 6
    assert df.filter("alert_label IS NULL").select("label").distinct().collect()[0].label == 1.0
