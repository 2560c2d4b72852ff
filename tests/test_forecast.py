"""Forecasts of the coming week: what they may know, their quality, and small or faultless fleets."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orefleet.operators import classifier, forecast
from orefleet.plans import queries
from orefleet.sources.tables import read_table


def test_outcomes_and_quality(spark, medium):
    machines = [r[0] for r in read_table(spark, medium, "machines").select("machine_id").collect()]
    readings = read_table(spark, medium, "sensor_data").select("machine_id", "timestamp", "alert_label")
    readings = [r for r in readings.collect() if r.timestamp]
    end = max(r.timestamp for r in readings).date()
    alerts = {
        (r.machine_id, (end - r.timestamp.date() + dt.timedelta(6)).days // 7)
        for r in readings
        if r.alert_label not in (None, "Normal")
    }
    found = queries.failure_forecast_job(spark, medium).collect()
    assert {(r.machine_id, r.forecast_date) for r in found} == {
        (m, end - dt.timedelta(7 * w)) for m in machines for w in range(5)
    }
    assert len(found) == 5 * len(machines) and all(0 <= r.probability <= 1 for r in found)
    known = []
    for r in found:
        weeks = (end - r.forecast_date).days // 7
        assert r.failed == (((r.machine_id, weeks) in alerts) if weeks else None)
        if weeks:
            known.append((r.probability, r.failed))
    share = sum(f for _, f in known) / len(known)
    assert sum((p - f) ** 2 for p, f in known) / len(known) < share * (1 - share)


def test_later_readings_change_no_forecast(spark, medium):
    readings, machines = (read_table(spark, medium, t) for t in ("sensor_data", "machines"))
    end = forecast.last_day(readings)
    known = lambda rows: {
        (r.machine_id, r.forecast_date): r.probability for r in forecast.forecasts(rows, machines).collect()
    }
    before = known(readings)
    date = end - dt.timedelta(14)
    # From that date on, every reading becomes an alert; the newest stays, so that the dates do.
    changed = F.when(F.col("timestamp") >= F.lit(date).cast("timestamp"), "made up")
    after = known(readings.withColumn("alert_label", changed.otherwise(F.col("alert_label"))))
    same = [k for k in before if k[1] <= date]
    assert len(same) == 3 * machines.count()
    assert all(abs(before[k] - after[k]) < 1e-9 for k in same)
    assert any(before[k] != after[k] for k in before if k[1] > date)


def test_refuses_fewer_than_100_readings_to_learn_from(spark, medium):
    readings, machines = (read_table(spark, medium, t) for t in ("sensor_data", "machines"))
    newest = readings.orderBy(F.desc("timestamp")).limit(300)
    for rows in (newest, readings.limit(0)):
        with pytest.raises(classifier.TooFewReadings):
            forecast.forecasts(rows, machines)
    assert forecast.forecasts(readings, machines.limit(0)).count() == 0


def test_a_fleet_without_faults(spark, medium):
    readings, machines = (read_table(spark, medium, t) for t in ("sensor_data", "machines"))
    for label, chance in (("Normal", 0), ("made up", 1)):
        rows = readings.withColumn("alert_label", F.lit(label))
        scores = classifier.score_readings(rows, machines)
        assert [tuple(r) for r in scores.select("prediction", "probability").distinct().collect()] == [(chance, chance)]
        assert classifier.classifier_accuracy(rows, machines).first().accuracy == 1
        found = forecast.forecasts(rows, machines).where("failed IS NOT NULL")
        assert found.where("probability NOT BETWEEN 0 AND 1 OR isnan(probability)").count() == 0
