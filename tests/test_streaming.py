"""Continuous queries: final results equal the batch answers, also across restarts from the
checkpoint and when a micro-batch is replayed."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from orefleet.operators import breaches, ingest, similarity
from orefleet.plans import streams
from orefleet.session import fresh_folder
from orefleet.sources.tables import read_table
from orefleet.streaming import queries as SQ
from orefleet.streaming import sinks
from orefleet.streaming.sources import land_in_order, read_message_stream, read_readings_stream
from tests.oracle import assert_same

CASES = [
    ("stream_alerts", SQ.STREAM_ALERTS_SQL),
    ("stream_anomaly_counts", SQ.STREAM_ANOMALY_COUNTS_SQL),
    ("stream_latest_readings", SQ.STREAM_LATEST_READINGS_SQL),
    ("stream_alert_counts_hourly", SQ.STREAM_ALERT_COUNTS_HOURLY_SQL),
    ("stream_online_machines", SQ.STREAM_ONLINE_MACHINES_SQL),
    ("stream_threshold_breaches", breaches.THRESHOLD_BREACHES_SQL),
    ("stream_similarity_alerts", similarity.SIMILARITY_ALERTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_matches_sql(spark, medium, name, sql):
    assert_same(getattr(streams, name)(spark, medium), sql, medium)


def test_approx_online_machines_error_bounds(spark, medium):
    approx = {r.window_start: r.machines for r in streams.approx_online_machines(spark, medium).collect()}
    exact = {r.w: r.n for r in (
        read_table(spark, medium, "sensor_data")
        .filter("machine_id IS NOT NULL AND timestamp IS NOT NULL")
        .groupBy(F.window("timestamp", "1 hour").start.alias("w"))
        .agg(F.count_distinct("machine_id").alias("n"))
        .collect()
    )}
    assert approx.keys() == exact.keys()
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


def _split_landing(spark, df, order_by, files, work):
    """Land ``files`` ordered files in a staging folder; return (staging, landing) folders."""
    staging = land_in_order(df, f"{work}/staging", order_by, files)
    landing = f"{work}/landing"
    os.makedirs(landing)
    parts = sorted(p for p in os.listdir(staging) if p.startswith("part-"))
    return staging, landing, parts


def _deliver(staging, landing, names):
    for n in names:
        shutil.copy2(os.path.join(staging, n), os.path.join(landing, n))


def _drop_last_commit(checkpoint):
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_anomaly_counts_survive_restart_and_replay(spark, small):
    work = fresh_folder(spark, "restart-counts")
    readings = read_table(spark, small, "sensor_data")
    staging, landing, parts = _split_landing(spark, readings, "id", 6, work)
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    _deliver(staging, landing, parts[:3])
    SQ.start_anomaly_counts(read_readings_stream(spark, landing, 1), out, ckpt, True).awaitTermination()
    _drop_last_commit(ckpt)  # the last batch ran but its commit was lost: it is replayed
    _deliver(staging, landing, parts[3:])
    SQ.start_anomaly_counts(read_readings_stream(spark, landing, 1), out, ckpt, True).awaitTermination()
    got = SQ.read_latest(spark, out, ["machine_id", "alert_label"])
    want = (
        readings.filter("alert_label IS NOT NULL AND alert_label <> 'Normal'")
        .groupBy("machine_id", "alert_label").agg(F.count(F.lit(1)).alias("nombre_alertes"))
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_alerts_and_hourly_counts_survive_restart(spark, small):
    work = fresh_folder(spark, "restart-alerts")
    readings = read_table(spark, small, "sensor_data")
    staging, landing, parts = _split_landing(spark, readings, "id", 5, work)
    for start, read, name in [
        (SQ.start_alerts, lambda p: SQ.read_appended(spark, p), "alerts"),
        (SQ.start_alert_counts_hourly, lambda p: SQ.read_latest(spark, p, ["window_start"]), "hourly"),
    ]:
        out, ckpt = f"{work}/{name}", f"{work}/{name}-ckpt"
        land = f"{landing}-{name}"
        os.makedirs(land)
        _deliver(staging, land, parts[:2])
        start(read_readings_stream(spark, land, 1), out, ckpt, True).awaitTermination()
        _drop_last_commit(ckpt)
        _deliver(staging, land, parts[2:])
        start(read_readings_stream(spark, land, 1), out, ckpt, True).awaitTermination()
        got = read(out)
        if name == "alerts":
            want = readings.filter("alert_label IS NOT NULL AND alert_label <> 'Normal'").select(
                "id", "machine_id", "timestamp", "alert_label")
        else:
            want = (
                readings.filter("timestamp IS NOT NULL")
                .groupBy(F.window("timestamp", "1 hour").alias("w"))
                .agg(F.count(F.lit(1)).alias("readings"),
                     F.count_if(F.expr("alert_label IS NOT NULL AND alert_label <> 'Normal'"))
                     .alias("alerts"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "readings", "alerts")
            )
            got = got.select(*want.columns)
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0, name


def test_ingest_stream_equals_batch_across_restart(spark, small):
    work = fresh_folder(spark, "restart-ingest")
    messages = read_table(spark, small, "telemetry_messages")
    machines = read_table(spark, small, "machines")
    staging, landing, parts = _split_landing(spark, messages, "msg_offset", 4, work)
    store, ckpt = f"{work}/store", f"{work}/ckpt"
    _deliver(staging, landing, parts[:2])
    SQ.start_ingest(read_message_stream(spark, landing, 1), machines, store, ckpt, True).awaitTermination()
    _drop_last_commit(ckpt)
    _deliver(staging, landing, parts[2:])
    SQ.start_ingest(read_message_stream(spark, landing, 1), machines, store, ckpt, True).awaitTermination()
    got = SQ.read_ingested(spark, store).drop("wear_metals_ppm")
    want = ingest.ingest_messages(messages, machines).drop("wear_metals_ppm")
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_stream_without_alerts_gives_an_empty_result(spark, small):
    work = fresh_folder(spark, "no-alerts")
    read_table(spark, small, "sensor_data").where("alert_label = 'Normal'").write.parquet(f"{work}/in")
    stream = read_readings_stream(spark, f"{work}/in", 10)
    SQ.start_anomaly_counts(stream, f"{work}/out", f"{work}/ckpt", True).awaitTermination()
    assert SQ.read_latest(spark, f"{work}/out", ["machine_id", "alert_label"]).collect() == []


def _restart_cases(spark, small):
    machines = read_table(spark, small, "machines")
    configs = read_table(spark, small, "machine_configurations")
    signatures = similarity.build_signatures(read_table(spark, small, "sensor_data"))
    return {
        "latest": (SQ.start_latest_readings, lambda p: SQ.read_latest(spark, p, ["machine_id"])),
        "online": (SQ.start_online_machines, lambda p: SQ.read_online_machines(spark, p)),
        "approx": (SQ.start_approx_online_machines,
                   lambda p: SQ.read_latest(spark, p, ["window_start"])),
        "breaches": (
            lambda s, p, c, a: SQ.start_threshold_breaches(s, machines, configs, p, c, a),
            lambda p: SQ.read_appended(spark, p),
        ),
        "similarity": (
            lambda s, p, c, a: SQ.start_similarity_alerts(s, signatures, p, c, a),
            lambda p: SQ.read_appended(spark, p),
        ),
    }


@pytest.mark.parametrize("case", ["latest", "online", "approx", "breaches", "similarity"])
def test_restart_gives_the_same_final_result(spark, small, case):
    start, read = _restart_cases(spark, small)[case]
    work = fresh_folder(spark, f"restart-{case}")
    readings = read_table(spark, small, "sensor_data")
    staging, landing, parts = _split_landing(spark, readings, "id", 6, work)
    # One run over everything at once.
    whole = f"{work}/whole-landing"
    os.makedirs(whole)
    _deliver(staging, whole, parts)
    start(read_readings_stream(spark, whole, 6), f"{work}/whole", f"{work}/whole-ckpt",
          True).awaitTermination()
    # The same stream delivered in two parts, stopped in between, with the last batch replayed.
    out, ckpt = f"{work}/out", f"{work}/ckpt"
    _deliver(staging, landing, parts[:3])
    start(read_readings_stream(spark, landing, 1), out, ckpt, True).awaitTermination()
    _drop_last_commit(ckpt)
    _deliver(staging, landing, parts[3:])
    start(read_readings_stream(spark, landing, 1), out, ckpt, True).awaitTermination()
    once, twice = read(f"{work}/whole"), read(out)
    cols = [c for c in once.columns if c != "batch"]
    once, twice = once.select(*cols), twice.select(*cols)
    assert twice.count() == once.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_changelogs_read_few_batches_and_new_checkpoints_win(spark, monkeypatch):
    monkeypatch.setattr(sinks, "SNAPSHOT_BATCHES", 3)
    work = fresh_folder(spark, "changelog")
    path = f"{work}/log"
    rows = lambda *x: spark.createDataFrame(x, "k string, v long")
    write = sinks.changelog_writer(path, ["k"], sinks._epoch(spark, path, f"{work}/a"))
    opened = lambda log: {f.rpartition("/")[0] for f in log.inputFiles()}
    values = {}
    for batch in range(8):
        changed = [("last", batch), (None if batch == 4 else f"k{batch}", batch)]
        write(rows(*changed), batch)
        values.update(changed)
        if batch % 2:  # a replay changes nothing
            write(rows(*changed), batch)
        log = sinks.read_changelog(spark, path, ["k"])
        assert dict(map(tuple, log.collect())) == values
        assert len(opened(log)) <= 1 + 2 * 3
    assert sinks._epoch(spark, path, f"{work}/a") == 0
    # A stream that starts again from nothing numbers its batches from 0, and its values count.
    assert sinks._epoch(spark, path, f"{work}/b") == 1
    again = sinks.changelog_writer(path, ["k"], 1)
    for batch in range(4):
        again(rows(("last", -batch), ("k7", 70)), batch)
        values |= {"last": -batch, "k7": 70}
        assert dict(map(tuple, sinks.read_changelog(spark, path, ["k"]).collect())) == values
