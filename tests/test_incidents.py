"""Incidents, uptime and store creation on small rows built here, midnight included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orefleet.operators import incidents
from orefleet.plans import queries


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2026-06-{text}+00:00")


def readings(spark, rows):
    rows = [(i, m, at(t) if t else None, label) for i, (m, t, label) in enumerate(rows)]
    return spark.createDataFrame(rows, "id long, machine_id string, timestamp timestamp, alert_label string")


def test_incident_runs_over_days_without_readings(spark):
    found = incidents.alert_incidents(
        readings(
            spark,
            [
                ("a", "01 10:00:00", "Normal"),
                ("a", "01 23:59:00", "Heat"),
                ("a", "02 12:00:00", ""),
                ("a", "04 12:00:00", "Heat"),
                ("a", "04 13:00:00", None),
                ("a", "05 00:00:00", "Oil"),
                ("b", "02 12:00:00", "Oil"),
                (None, "02 12:00:00", "Oil"),
                ("b", None, "Oil"),
            ],
        )
    ).orderBy("first_id").collect()
    assert [(r.machine_id, r.first_id, r.alerts, r.labels) for r in found] == [
        ("a", 1, 3, ["", "Heat"]),
        ("a", 5, 1, ["Oil"]),
        ("b", 6, 1, ["Oil"]),
    ]
    ends = [r.ended_at and r.ended_at.astimezone(dt.timezone.utc) for r in found]
    assert ends == [at("04 13:00:00"), None, None]


def test_uptime_is_divided_at_midnight(spark):
    found = incidents.machine_uptime(
        readings(
            spark,
            [
                ("a", "01 23:59:00", None),
                ("a", "01 23:59:00", None),
                ("a", "02 00:01:00", None),  # touches the span before it
                ("a", "02 00:03:00.000001", None),
                ("b", "01 23:58:00", None),  # ends at midnight exactly
            ],
        )
    ).orderBy("machine_id", "day").collect()
    assert [(r.machine_id, r.day.day, r.online_seconds, r.periods) for r in found] == [
        ("a", 1, Decimal("60.000000"), 1),
        ("a", 2, Decimal("300.000000"), 1),
        ("b", 1, Decimal("120.000000"), 1),
    ]


def test_no_readings(spark):
    none = readings(spark, [("a", None, None)])
    assert incidents.alert_incidents(none).count() == incidents.machine_uptime(none).count() == 0
