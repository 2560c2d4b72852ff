"""Message decoding and validation against a plain-Python reading of the same bodies, plus
hand-written edge cases and the encode/ingest round trip."""

from __future__ import annotations

import json
import re
from decimal import ROUND_HALF_UP, Decimal
from functools import reduce

import pytest
from pyspark.sql import functions as F

from orefleet.operators import ingest
from orefleet.schemas import METRICS
from orefleet.sources.tables import read_table
from tests.oracle import assert_same

PLAIN = re.compile(ingest.PLAIN_DECIMAL)


def _reject_constant(name):
    raise ValueError(name)


def brute_force(value: str, known: set[str]):
    """(reason, typed metrics, label) computed with the json module and Decimal arithmetic."""
    try:
        body = json.loads(
            value,
            parse_float=Decimal,
            parse_int=Decimal,
            parse_constant=_reject_constant,
        )
    except ValueError:
        return "not_json", None, None
    if not isinstance(body, dict):
        return "not_json", None, None
    if body.get("machine_id") is None or any(m not in body for m, _, _ in METRICS):
        return "missing_key", None, None
    typed = {}
    for m, p, s in METRICS:
        v = body[m]
        if v is None:
            typed[m] = None
        elif isinstance(v, Decimal):
            typed[m] = v
        elif isinstance(v, str) and PLAIN.match(v):
            typed[m] = Decimal(v)
        else:
            return "bad_value", None, None
    for m, p, s in METRICS:
        if typed[m] is not None:
            q = typed[m].quantize(Decimal(1).scaleb(-s), rounding=ROUND_HALF_UP)
            if abs(q) >= Decimal(10) ** (p - s):
                return "overflow", None, None
            typed[m] = q
    label = body["alert_label"] if "alert_label" in body else "Normal"
    if label is not None and len(label) > 100:
        return "label_too_long", None, None
    if body["machine_id"] not in known:
        return "unknown_machine", None, None
    return None, typed, label


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_validation_matches_brute_force(spark, sf):
    import os

    loc = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    raw = read_table(spark, loc, "telemetry_messages")
    machines = read_table(spark, loc, "machines")
    known = {r.machine_id for r in machines.select("machine_id").collect()}
    expected = {r.msg_offset: brute_force(r.value, known) for r in raw.collect()}
    rejected = {r.msg_offset: r.reason for r in ingest.validate_messages(raw, machines).collect()}
    want_rejected = {k: v[0] for k, v in expected.items() if v[0] is not None}
    assert rejected == want_rejected
    accepted = ingest.ingest_messages(raw, machines).collect()
    assert {r.id for r in accepted} == {k for k, v in expected.items() if v[0] is None}
    for r in accepted:
        _, typed, label = expected[r.id]
        assert r.alert_label == label
        for m, _, _ in METRICS:
            assert getattr(r, m) == typed[m], (r.id, m)


# Made-up message bodies for the test.
EDGE = [
    (1, '{"machine_id": "M1", %s}'),
    (2, '{"machine_id": "M1", "alert_label": null, %s}'),
    (3, '{"machine_id": "M1", "alert_label": "", %s}'),
    (4, "{not json"),
    (5, '{"machine_id": "M9", %s}'),
    (6, '{"machine_id": "M1", "alert_label": "Normal", %s, "extra": {"a": 1}}'),
]


def _body(template: str, **overrides) -> str:
    vals = {m: "1.5" for m, _, _ in METRICS}
    vals.update(overrides)
    inner = ", ".join(f'"{k}": {v}' for k, v in vals.items() if v is not None)
    return template % inner if "%s" in template else template


def test_edge_cases(spark):
    machines = spark.createDataFrame([("M1",)], "machine_id string")
    rows = [(o, t, _body(t)) for o, t in EDGE]
    rows.append((7, "", _body('{"machine_id": "M1", %s}', humidity_percent="1000")))
    rows.append((8, "", _body('{"machine_id": "M1", %s}', amperage=None)))
    rows.append((9, "", _body('{"machine_id": "M1", %s}', amperage="null")))
    rows.append((10, "", _body('{"machine_id": "M1", %s}', amperage='"n/a"')))
    rows.append((11, "", _body('{"machine_id": "M1", %s}', amperage='"12,5"')))
    rows.append((12, "", _body('{"machine_id": "M1", %s}', amperage='"12.34565"')))
    rows.append((13, "", _body('{"machine_id": "M1", %s}', amperage="12.34565")))
    raw = spark.createDataFrame(
        [(o, b) for o, _, b in rows], "msg_offset long, value string"
    ).withColumn("received_at", F.lit("2026-01-01 00:00:00").cast("timestamp"))
    reasons = {r.msg_offset: r.reason for r in ingest.validate_messages(raw, machines).collect()}
    assert reasons == {
        4: "not_json",
        5: "unknown_machine",
        7: "overflow",
        8: "missing_key",
        10: "bad_value",
        11: "bad_value",
    }
    got = {r.id: r for r in ingest.ingest_messages(raw, machines).collect()}
    assert got[1].alert_label == "Normal"
    assert got[2].alert_label is None
    assert got[3].alert_label == ""
    assert got[9].amperage is None
    assert got[12].amperage == Decimal("12.3457")
    assert got[13].amperage == Decimal("12.3457")
    decoded = {r.msg_offset: r for r in ingest.decode_messages(raw).collect()}
    assert decoded[4].parsed is False and decoded[4].missing_keys is None
    assert decoded[8].missing_keys == ["amperage"]
    assert decoded[10].invalid_keys == ["amperage"]
    assert decoded[9].invalid_keys == [] and decoded[9].amperage is None


def test_encode_then_ingest_round_trip(spark, small):
    readings = read_table(spark, small, "sensor_data")
    messages = ingest.encode_messages(readings).select(
        F.col("id").alias("msg_offset"),
        F.lit("2030-01-01 00:00:00").cast("timestamp").alias("received_at"),
        "value",
    )
    machines = readings.select("machine_id").filter("machine_id IS NOT NULL").distinct()
    back = ingest.ingest_messages(messages, machines, time="event")
    cols = [c for c in readings.columns if c != "wear_metals_ppm"]
    have = readings.filter("machine_id IS NOT NULL").select(*cols)
    assert have.exceptAll(back.select(*cols)).count() == 0
    assert back.select(*cols).exceptAll(have).count() == 0


def test_redelivered_matches_sql(spark, medium):
    readings = read_table(spark, medium, "sensor_data")
    assert_same(ingest.redelivered_readings(readings), ingest.REDELIVERED_READINGS_SQL, medium)


def test_repeated_keys_partial_times_and_line_ends(spark):
    """Made-up bodies: one key twice, a time without a date, and a number with a line end."""
    body = '{"machine_id": "A", "machine_id": "B", "timestamp": "12:30:00", "amperage": "12.5\\n"}'
    rows = spark.createDataFrame([(1, body)], "msg_offset long, value string")
    found = ingest.decode_messages(rows).first()
    assert found.parsed and found.machine_id == "B" and found.event_time is None
    assert found.amperage is None and "amperage" in found.invalid_keys


def test_copies_are_told_from_readings_with_other_nulls(spark, small):
    one = read_table(spark, small, "sensor_data").where("id IS NOT NULL").limit(1).withColumn(
        "wear_metals_ppm", F.map_from_arrays(F.array(F.lit("Fe"), F.lit("Cu")), F.array(F.lit(1.0), F.lit(2.0)))
    )
    swapped = F.map_from_arrays(F.array(F.lit("Cu"), F.lit("Fe")), F.array(F.lit(2.0), F.lit(1.0)))
    null, five = F.lit(None), F.lit(5)
    rows = [
        one.withColumns({"id": F.lit(1), "water_ppm": null, "tbn_value": five}),
        one.withColumns({"id": F.lit(2), "water_ppm": five, "tbn_value": null}),
        one.withColumns({"id": F.lit(3), "water_ppm": null, "tbn_value": five, "wear_metals_ppm": swapped}),
    ]
    schema = one.schema
    every = reduce(lambda a, b: a.union(b), [r.select([F.col(f.name).cast(f.dataType) for f in schema]) for r in rows])
    assert [r.ids for r in ingest.redelivered_readings(every).collect()] == [[1, 3]]
