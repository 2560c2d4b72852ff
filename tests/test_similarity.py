"""Similarity matching: hand-computed probes, zero vectors, empty sets, the SQL answer, and the
error bounds of the approximate matcher."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from orefleet.functions.columns import is_alert
from orefleet.operators import similarity
from orefleet.plans import queries
from orefleet.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same

FIELDS = [c for c, _ in similarity.SIGNATURE_FIELDS]
T0 = dt.datetime(2026, 1, 1)


def _readings(spark, rows):
    """Readings with the five signature fields given raw, in field order (made up for the test)."""
    schema = "id long, machine_id string, alert_label string, timestamp timestamp, " + ", ".join(
        f"{c} decimal(10,4)" for c in FIELDS
    )
    from decimal import Decimal

    data = [
        (i, m, lab, T0, *[None if v is None else Decimal(str(v)) for v in vals])
        for i, m, lab, vals in rows
    ]
    return spark.createDataFrame(data, schema)


def test_probes(spark):
    # Signatures A, B, C and three probes, values raw (vibration, amperage, oil, cycle, fuel).
    sigs = _readings(spark, [
        (1, "SA", "Vibration Excessive", (12, 240, 96, 8, 44)),
        (2, "SB", "Surchauffe Moteur", (2, 0, 110, 0, 25)),
        (3, "SC", "Basse Pression Huile", (2.2, 85, 72, 0, 0)),
    ])
    probes = _readings(spark, [
        (10, "TEST-01", "Normal", (2.1, 50, 60, 30, 15)),
        (11, "TEST-02", "Normal", (15, 300, 120, 10, 55)),
        (12, "PMP", "Normal", (2, 80, 70, 0, 0)),
        (13, "ZERO", "Normal", (0, 0, 0, 0, 0)),
        (14, "NULLS", "Normal", (None, None, None, None, None)),
    ])
    signatures = similarity.build_signatures(sigs)
    got = {r.id: r for r in similarity.match_signatures(probes, signatures).collect()}
    assert got[10].matched is False and got[10].score is None
    assert got[11].matched and got[11].signature_id == 1 and got[11].score == 1.0
    assert got[12].matched and got[12].signature_id == 3 and got[12].score == pytest.approx(0.999719)
    assert got[12].past_label == "Basse Pression Huile"
    assert not got[13].matched and not got[14].matched
    alerts = {r.id: r for r in similarity.similarity_alerts(probes, signatures).collect()}
    assert set(alerts) == {11, 12}
    assert alerts[11].similarity == "100.00%" and alerts[12].similarity == "99.97%"
    assert alerts[12].past_date == dt.date(2026, 1, 1)


def test_empty_signature_set_matches_nothing(spark):
    probes = _readings(spark, [(1, "M", "Normal", (2, 80, 70, 0, 0))])
    none = similarity.build_signatures(probes.filter("false"))
    rows = similarity.match_signatures(probes, none).collect()
    assert [r.matched for r in rows] == [False]


def test_ties_go_to_smaller_signature_id(spark):
    sigs = _readings(spark, [
        (7, "S7", "X", (1, 1, 1, 1, 1)),
        (5, "S5", "X", (2, 2, 2, 2, 2)),
    ])
    probes = _readings(spark, [(1, "M", "Normal", (1, 1, 1, 1, 1))])
    row = similarity.match_signatures(probes, similarity.build_signatures(sigs)).collect()[0]
    assert row.signature_id == 5


@pytest.mark.parametrize("name,sql", [
    ("match_signatures", similarity.MATCH_SIGNATURES_SQL),
    ("similarity_alert_job", similarity.SIMILARITY_ALERTS_SQL),
    ("reading_signatures", similarity.READING_SIGNATURES_SQL),
    ("signature_build_job", similarity.SIGNATURE_SET_SQL),
])
def test_matches_sql(spark, medium, name, sql):
    assert_same(getattr(queries, name)(spark, medium), sql, medium)


def test_approximate_matching_error_bounds(spark, medium):
    readings = read_table(spark, medium, "sensor_data")
    sigs = similarity.build_signatures(readings)
    exact = {r.id: r for r in similarity.match_signatures(readings, sigs).collect()}
    approx = {r.id: r for r in similarity.approx_match_signatures(readings, sigs).collect()}
    assert exact.keys() == approx.keys()
    vectors = {r.id: r.vector for r in similarity.reading_signatures(readings).collect()}
    sig_vec = {r.id: r.vector for r in sigs.collect()}
    matched = [i for i, r in exact.items() if r.matched]
    misses = [i for i in matched if not approx[i].matched]
    assert len(misses) <= 0.05 * len(matched)
    for i, r in approx.items():
        if not r.matched:
            continue
        assert exact[i].matched
        assert r.score >= 0.98 and r.score >= exact[i].score - 0.001
        a, b = vectors[i], sig_vec[r.signature_id]
        dot = sum(x * y for x, y in zip(a, b))
        cos = dot / (sum(x * x for x in a) ** 0.5 * sum(y * y for y in b) ** 0.5)
        assert r.score == pytest.approx(round(cos, 6), abs=1.1e-6)


def test_large_signature_sets_are_matched_in_parts(spark, small):
    readings = read_table(spark, small, "sensor_data")
    sigs = readings.select("id", similarity.signature_vector().alias("vector"), "machine_id",
                           "alert_label", "timestamp")
    whole = similarity.match_signatures(readings, sigs)
    parts = similarity.match_signatures(readings, sigs, shard=sigs.count() // 3)
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0
    assert whole.where("matched").count() > 0


def test_top_matches_in_parts(spark, small):
    readings = read_table(spark, small, "sensor_data")
    sigs = readings.select("id", similarity.signature_vector().alias("vector"), "machine_id",
                           "alert_label", "timestamp")
    whole = similarity.top_matches(readings, sigs, k=4)
    parts = similarity.top_matches(readings, sigs, k=4, shard=sigs.count() // 3)
    assert whole.count() > 2 * readings.count()
    assert whole.exceptAll(parts).count() == 0 and parts.exceptAll(whole).count() == 0


@pytest.mark.parametrize("slack, share", [(0.0, 0.2), (0.001, 0.05)])
def test_groups_are_skipped_without_losing_matches(spark, slack, share):
    vectors = lambda rows: np.array([r.vector for r in rows.select("vector").collect()])
    large = similarity.reading_signatures(read_table(spark, data_dir("sf0.1"), "sensor_data"))
    ids, sigs = similarity._matrix(
        [(r.id, *r.vector) for r in large.where(is_alert()).select("id", "vector").collect()]
    )
    readings = vectors(large.where("id % 100 = 0"))
    groups = similarity.SignatureGroups(ids, sigs)
    scores, held = np.full((len(readings), 1), -np.inf), np.zeros((len(readings), 1), np.int64)
    groups.improve(readings, scores, held, 0.98, slack)
    assert groups.comparisons < share * len(readings) * len(sigs)
    for start in range(0, len(readings), 500):
        cos = similarity._cosines(readings[start : start + 500], sigs)
        best, found = cos.max(axis=1), scores[start : start + 500, 0]
        matched = best >= 0.98
        assert ((found >= 0.98) == matched).all()
        assert (best - found <= slack)[matched].all()
        if not slack:
            assert (held[start : start + 500, 0] == ids[cos.argmax(axis=1)])[matched].all()


def test_signature_set_is_bounded_and_earliest(spark, medium):
    readings = read_table(spark, medium, "sensor_data")
    sigs = similarity.build_signatures(readings)
    ids = [r.id for r in sigs.collect()]
    alerts = readings.filter("alert_label IS NOT NULL AND alert_label <> 'Normal'")
    assert sorted(ids) == [r.id for r in alerts.orderBy("id").limit(500).collect()]
    assert sigs.filter(F.size("vector") != 5).count() == 0


def test_top_matches_against_plain_python(spark, small):
    readings = read_table(spark, small, "sensor_data")
    sigs = similarity.build_signatures(readings)
    vectors = {r.id: r.vector for r in similarity.reading_signatures(readings).collect()}
    sig_vec = sorted((r.id, r.vector) for r in sigs.collect())

    def norm(v):
        total = v[0] * v[0]
        for x in v[1:]:
            total = total + x * x
        return total ** 0.5

    def rounded(x):
        y = x * 1e6
        return (1 if y >= 0 else -1) * int(abs(y) + 0.5) / 1e6

    want = {}
    for rid, v in vectors.items():
        nv = norm(v)
        if nv == 0:
            continue
        scored = []
        for sid, s in sig_vec:
            ns = norm(s)
            if ns == 0:
                continue
            dot = v[0] * s[0]
            for i in range(1, 5):
                dot = dot + v[i] * s[i]
            scored.append((-rounded(dot / (nv * ns)), sid))
        scored.sort()
        top = [(sid, -neg) for neg, sid in scored[:3] if -neg >= 0.98]
        if top:
            want[rid] = top
    got = {}
    for r in similarity.top_matches(readings, sigs, k=3).collect():
        got.setdefault(r.id, []).append((r.rank, r.signature_id, r.score))
    got = {rid: [(sid, sc) for _, sid, sc in sorted(v)] for rid, v in got.items()}
    assert got.keys() == want.keys()
    for rid in want:
        assert [s for s, _ in got[rid]] == [s for s, _ in want[rid]], rid
        assert [sc for _, sc in got[rid]] == pytest.approx([sc for _, sc in want[rid]], abs=1e-12)
    best = {r.id: r.signature_id for r in similarity.match_signatures(readings, sigs).collect()
            if r.matched}
    assert best == {rid: v[0][0] for rid, v in got.items()}


def test_signatures_are_searched_once(spark, small):
    readings = spark.read.parquet(f"{small}/sensor_data.parquet")
    signatures = similarity.build_signatures(readings)
    for found in (
        similarity.match_signatures(readings, signatures),
        similarity.similarity_alerts(readings, signatures),
    ):
        plan = found._jdf.queryExecution().optimizedPlan().toString()
        assert "GlobalLimit" not in plan
