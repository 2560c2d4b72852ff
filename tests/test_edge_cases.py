"""Small hand-built tables for the cases the generated tables do not contain: null and empty
labels, equal timestamps, window bounds, halfway rounding, null brands, omitted update fields,
empty fleets and empty readings. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orefleet import schemas
from orefleet.operators import classifier, fleet, monitoring, registry, stats

T = dt.datetime(2026, 5, 1, 12, 0, 0)


def _readings(spark, rows):
    """rows: (id, machine_id, timestamp, oil_temp_c, alert_label); other metrics null."""
    full = []
    for rid, mid, ts, temp, label in rows:
        values = {c: None for c in schemas.SENSOR_COLUMNS}
        values.update(id=rid, machine_id=mid, timestamp=ts, alert_label=label,
                      oil_temp_c=None if temp is None else Decimal(str(temp)))
        full.append(tuple(values[c] for c in schemas.SENSOR_COLUMNS))
    return spark.createDataFrame(full, schemas.SENSOR_DATA)


def _machines(spark, rows):
    """rows: (machine_id, type_id, brand_id, status)."""
    full = [(m, t, b, None, None, None, 0, Decimal("0"), s) for m, t, b, s in rows]
    return spark.createDataFrame(full, schemas.MACHINES)


def _configs(spark, rows):
    """rows: (config_id, type_id, brand_id, temp_threshold_max)."""
    full = []
    for cid, t, b, temp in rows:
        values = {n: None for n in schemas.MACHINE_CONFIGURATIONS.fieldNames()}
        values.update(config_id=cid, type_id=t, brand_id=b,
                      temp_threshold_max=None if temp is None else Decimal(str(temp)))
        full.append(tuple(values[n] for n in schemas.MACHINE_CONFIGURATIONS.fieldNames()))
    return spark.createDataFrame(full, schemas.MACHINE_CONFIGURATIONS)


def test_labels_null_empty_and_variants(spark):
    r = _readings(spark, [
        (1, "M1", T, 70, None),
        (2, "M1", T - dt.timedelta(hours=1), 70, ""),
        (3, "M1", T - dt.timedelta(hours=2), 70, "NORMAL"),
        (4, "M1", T - dt.timedelta(hours=3), 70, "Normal"),
        (5, "M1", T - dt.timedelta(hours=4), 70, " Normal"),
    ])
    counts = {r.alert_label: r.nombre_alertes for r in stats.anomaly_counts(r).collect()}
    assert counts == {"": 1, "NORMAL": 1, " Normal": 1}
    st = monitoring.machine_stats(r).collect()[0]
    assert st.alerts_count == 3 and st.total_records == 5
    m = _machines(spark, [("M1", 1, 1, "Actif")])
    latest = monitoring.latest_readings(r, m, _configs(spark, [])).collect()[0]
    assert latest.alert_label == "Normal" and latest.temp == 70.0
    labels = {x.id: x.label for x in classifier.training_features(r, m).collect()}
    assert labels == {1: 1.0, 2: 1.0, 3: 1.0, 4: 0.0, 5: 1.0}


def test_latest_reading_ties_and_null_times(spark):
    r = _readings(spark, [
        (10, "M1", T, 70, "Normal"),
        (11, "M1", T, 71, "Surchauffe Moteur"),
        (12, "M1", None, 72, "Normal"),
        (13, "M2", None, 60, ""),
        (14, None, T, 99, "X"),
        (15, "M9", T, 50, "Normal"),
    ])
    m = _machines(spark, [("M1", 1, None, "Panne"), ("M2", 2, 2, "Actif")])
    c = _configs(spark, [(1, 1, None, 99), (2, 2, 2, None)])
    got = {x.machine_id: x for x in monitoring.latest_readings(r, m, c).collect()}
    assert set(got) == {"M1", "M2"}
    assert got["M1"].temp == 71.0 and got["M1"].alert_label == "Surchauffe Moteur"
    assert got["M1"].temp_max == 85.0 and got["M1"].status == "Panne"
    assert got["M2"].timestamp is None and got["M2"].alert_label == "Normal"
    assert got["M2"].temp_max == 85.0


def test_window_bounds_are_inclusive(spark):
    r = _readings(spark, [
        (1, "M1", T, 70, "X"),
        (2, "M2", T - dt.timedelta(hours=1), 70, "X"),
        (3, "M3", T - dt.timedelta(hours=1, microseconds=1), 70, "X"),
        (4, "M4", T - dt.timedelta(minutes=2), 70, "Normal"),
        (5, "M5", T - dt.timedelta(minutes=2, microseconds=1), 70, "Normal"),
        (6, "M6", T - dt.timedelta(minutes=15), 70, "X"),
    ])
    m = _machines(spark, [("M1", 1, 1, "Actif")])
    assert monitoring.alert_count(r).collect()[0].recent_alerts == 3
    assert monitoring.machine_availability(r, m).collect()[0].online_machines == 2
    assert {x.id for x in monitoring.active_alerts(r).collect()} == {1, 6}
    ov = monitoring.fleet_overview(r, m).collect()[0]
    assert (ov.as_of, ov.recent_alerts, ov.online_machines, ov.total_records) == (T, 3, 2, 6)


def test_halfway_means_round_both_ways(spark):
    r = _readings(spark, [(1, "M1", T, "70.12", "Normal"), (2, "M1", T, "70.13", "Normal")])
    assert monitoring.machine_stats(r).collect()[0].avg_temp == 70.13
    m = _machines(spark, [("M1", 1, None, "Actif")])
    st = stats.model_stats(r, m)
    assert st.collect()[0].temp_moyenne == Decimal("70.125000")
    types = spark.createDataFrame([(1, "Broyeur")], "type_id int, name string")
    brands = spark.createDataFrame([], "brand_id int, name string")
    rep = stats.model_report(st, types, brands).collect()[0]
    assert rep.temp == Decimal("70.12") and rep.brand == ""


def test_negative_and_null_means(spark):
    r = _readings(spark, [(1, "M1", T, "-0.005", "Normal"), (2, "M2", T, None, "Normal")])
    got = {x.machine_id: x for x in monitoring.machine_stats(r).collect()}
    assert got["M1"].avg_temp == -0.01 and got["M2"].avg_temp == 0.0 and got["M2"].max_temp == 0.0


def test_empty_readings(spark):
    r = _readings(spark, [])
    m = _machines(spark, [])
    ov = monitoring.fleet_overview(r, m).collect()[0]
    assert ov.total_records == 0 and ov.last_update is None and ov.recent_alerts == 0
    assert ov.total_machines == 0 and ov.online_machines == 0
    assert monitoring.machine_stats(r).count() == 0
    s = monitoring.ingest_summary(r).collect()[0]
    assert s.total_records == 0 and s.last_update is None


def test_pages_past_the_end_and_empty_fleet(spark):
    m = _machines(spark, [(f"M{i:02d}", 1, None, "Actif") for i in range(12)])
    types = spark.createDataFrame([(1, "Broyeur")], "type_id int, name string")
    brands = spark.createDataFrame([], "brand_id int, name string")
    zones = spark.createDataFrame([], "localisation_id int, name string")
    page2 = fleet.machine_page(m, types, brands, zones, page=2, per_page=10).collect()
    assert [(x.position, x.machine_id) for x in page2] == [(11, "M10"), (12, "M11")]
    assert page2[0].brand_name is None and page2[0].type_name == "Broyeur"
    assert fleet.machine_page(m, types, brands, zones, page=3).count() == 0
    info = fleet.page_info(_machines(spark, []), 10).collect()[0]
    assert (info.total_machines, info.total_pages) == (0, 0)
    assert fleet.page_info(m, 10).collect()[0].total_pages == 2


def test_config_update_omitting_a_field_sets_it_null(spark):
    configs = _configs(spark, [(1, 1, 1, 90), (2, 1, 2, 91)])
    upd_schema = schemas.CONFIG_UPDATES
    rows = [
        (1, T, *([Decimal("1.00")] * 3), None, *([Decimal("1.00")] * 5)),
        (1, T - dt.timedelta(days=1), *([Decimal("9.00")] * 9)),
        (7, T, *([Decimal("5.00")] * 9)),
    ]
    updates = spark.createDataFrame(rows, upd_schema)
    got = {x.config_id: x for x in registry.update_configs(configs, updates).collect()}
    assert got[1].temp_threshold_max is None and got[1].amperage_max_a == Decimal("1.00")
    assert got[2].temp_threshold_max == Decimal("91.00") and len(got) == 2


def test_recent_alerts_keep_five_newest(spark):
    rows = [(i, "M1", T - dt.timedelta(minutes=i), 70, "X") for i in range(1, 8)]
    rows.append((20, "M1", None, 70, "X"))
    r = _readings(spark, rows)
    got = monitoring.recent_alerts(r).orderBy("rank").collect()
    assert [x.id for x in got] == [1, 2, 3, 4, 5]
    detail = monitoring.machine_detail(r).collect()[0]
    assert [a.time for a in detail.recent_alerts] == [x.timestamp for x in got]
    none = monitoring.machine_detail(_readings(spark, [(1, "M2", T, 70, "Normal")])).collect()[0]
    assert none.recent_alerts == []


@pytest.mark.parametrize("window,expected", [("15 minutes", 1), ("1 hour", 2)])
def test_explicit_as_of(spark, window, expected):
    r = _readings(spark, [(1, "M1", T, 70, "X"), (2, "M1", T - dt.timedelta(minutes=30), 70, "X")])
    got = monitoring.alert_count(r, as_of="2026-05-01 12:00:00", window=window).collect()[0]
    assert got.recent_alerts == expected and got.as_of == T
    assert monitoring.alert_count(r, as_of=F.lit(T), window=window).collect()[0].recent_alerts == expected
