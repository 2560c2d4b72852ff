"""Jobs that write tables: stop conditions, empty outputs, all-or-nothing commits, and checks of
registry results against plain-Python versions of the same rules."""

from __future__ import annotations

import pytest

import datetime as dt
import json


from orefleet.operators import ingest, registry
from orefleet.plans import jobs, queries
from orefleet.schemas import METRICS
from orefleet.session import fresh_folder
from orefleet.sources import tables
from orefleet.sources.tables import read_table


def _folder_with(spark, small, **replace):
    """A table folder holding the small tables, with some replaced by the given frames."""
    root = fresh_folder(spark, "tables")
    for name in ("sensor_data", "machines", "machine_types", "brands"):
        df = replace.get(name, read_table(spark, small, name))
        tables.write_snapshot(df, root, name)
    return root


def test_statistics_job_stops_on_empty_readings(spark, small):
    empty = read_table(spark, small, "sensor_data").limit(0)
    source = _folder_with(spark, small, sensor_data=empty)
    target = fresh_folder(spark, "stats-empty")
    assert jobs.statistics_job(spark, source, target) is False
    assert not tables.path_exists(spark, target)


def test_empty_signature_set_is_written(spark, small):
    normal = read_table(spark, small, "sensor_data").filter("alert_label = 'Normal'")
    source = _folder_with(spark, small, sensor_data=normal)
    target = fresh_folder(spark, "sigs-empty")
    out = jobs.signature_build_job(spark, source, target)
    assert out.count() == 0
    assert out.columns == ["id", "vector", "machine_id", "alert_label", "timestamp"]


def test_predictive_job_refuses_small_input(spark, small):
    few = read_table(spark, small, "sensor_data").orderBy("id").limit(99)
    source = _folder_with(spark, small, sensor_data=few)
    target = fresh_folder(spark, "predict-small")
    assert jobs.predictive_job(spark, source, target) is None
    assert not tables.path_exists(spark, target)


def _brute_decode(value):
    from tests.test_ingest import _reject_constant, PLAIN
    from decimal import Decimal

    try:
        body = json.loads(value, parse_float=Decimal, parse_int=Decimal,
                          parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(body, dict):
        return None
    keys = ["machine_id"] + [m for m, _, _ in METRICS]
    out = {"missing": sorted(k for k in keys if k not in body), "invalid": []}
    for m, _, _ in METRICS:
        v = body.get(m)
        if isinstance(v, Decimal):
            out[m] = float(v)
        elif isinstance(v, str) and PLAIN.match(v):
            out[m] = float(Decimal(v))
        else:
            out[m] = None
            if m in body and v is not None:
                out["invalid"].append(m)
    out["invalid"].sort()
    out["label"] = body["alert_label"] if "alert_label" in body else "Normal"
    ts = body.get("timestamp")
    try:
        out["time"] = dt.datetime.fromisoformat(ts) if isinstance(ts, str) else None
    except ValueError:
        out["time"] = None
    out["machine_id"] = body.get("machine_id")
    return out


def test_decode_matches_brute_force(spark, medium):
    raw = read_table(spark, medium, "telemetry_messages")
    bodies = {r.msg_offset: r.value for r in raw.collect()}
    for r in ingest.decode_messages(raw).collect():
        want = _brute_decode(bodies[r.msg_offset])
        if want is None:
            assert r.parsed is False and r.missing_keys is None
            continue
        assert r.parsed and r.missing_keys == want["missing"] and r.invalid_keys == want["invalid"]
        assert r.alert_label == want["label"] and r.machine_id == want["machine_id"]
        assert r.event_time == want["time"], r.msg_offset
        for m, _, _ in METRICS:
            assert getattr(r, m) == want[m], (r.msg_offset, m)


def test_event_time_ingest_uses_body_time(spark, medium):
    raw = read_table(spark, medium, "telemetry_messages")
    arrived = {r.msg_offset: r.received_at for r in raw.collect()}
    decoded = {r.msg_offset: r.event_time for r in ingest.decode_messages(raw).collect()}
    rows = queries.ingest_messages_event_time(spark, medium).collect()
    assert rows
    for r in rows:
        assert r.timestamp == (decoded[r.id] or arrived[r.id])


def test_add_brands_matches_sequential_rules(spark, medium):
    brands = read_table(spark, medium, "brands")
    requests = read_table(spark, medium, "brand_requests")
    names = {r.name for r in brands.collect()}
    next_id = max(r.brand_id for r in brands.collect())
    expected = {}
    for q in sorted(requests.collect(), key=lambda q: q.request_id):
        ok = (q.name not in (None, "") and len(q.name) <= 100 and q.name not in names
              and (q.country is None or len(q.country) <= 50)
              and (q.support_contact is None or len(q.support_contact) <= 100))
        if ok:
            next_id += 1
            names.add(q.name)
            expected[next_id] = q.name
    table, rejected = registry.add_brands(brands, requests)
    added = {r.brand_id: r.name for r in table.join(brands.select("brand_id"), "brand_id",
                                                     "left_anti").collect()}
    assert added == expected
    assert rejected.count() + len(expected) == requests.count()


def test_provisioning_matches_sequential_rules(spark, medium):
    specs = read_table(spark, medium, "provisioning_specs").collect()
    types = {r.name: r.type_id for r in read_table(spark, medium, "machine_types").collect()}
    brands = read_table(spark, medium, "brands").collect()
    zones_df = read_table(spark, medium, "localisations")
    _, zones_all = registry.get_or_create_zones(
        read_table(spark, medium, "provisioning_specs"), zones_df)
    zones = {r.name: (r.localisation_id, r.elevation_base) for r in zones_all.collect()}
    taken = {r.machine_id for r in read_table(spark, medium, "machines").collect()}
    expected = {}
    for s in sorted(specs, key=lambda s: s.spec_id):
        if s.type_name not in types or s.zone_name not in zones:
            continue
        chosen = [b for b in brands if (b.name == s.brand_name if s.brand_name is not None
                                        else b.name not in (s.excluded_brands or []))]
        for b in sorted(chosen, key=lambda b: b.brand_id):
            for i in range(1, (s.machine_count or 0) + 1):
                mid = f"{b.name[:3].upper()}-{s.code}-{i:03d}"
                if mid in taken:
                    continue
                taken.add(mid)
                expected[mid] = (types[s.type_name], b.brand_id, zones[s.zone_name][0],
                                 zones[s.zone_name][1], s.date_achat)
    got = {r.machine_id: (r.type_id, r.brand_id, r.localisation_id, r.niveau_elevation_machine,
                          r.date_achat)
           for r in queries.provision_machines(spark, medium).collect()}
    assert got == expected
