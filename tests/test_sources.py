"""Storage: whole ingest batches, readings partitioned by UTC date, replay files in id order."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orefleet.plans import jobs
from orefleet.session import fresh_folder
from orefleet.sources import batches
from orefleet.sources.tables import read_table
from orefleet.streaming.sources import land_in_order

REJECTED = "msg_offset long, value string, reason string"


def test_readings_are_laid_out_by_utc_date(spark, small):
    readings = read_table(spark, small, "sensor_data").filter("timestamp IS NOT NULL")
    target = fresh_folder(spark, "layout")
    batches.store_batch(readings, spark.createDataFrame([], REJECTED), target, 3)
    (attempt,) = glob.glob(f"{target}/sensor_data.parquet/*")
    dates = sorted(d.split("=")[1] for d in os.listdir(attempt) if d.startswith("reading_date="))
    want = sorted(
        r.d.isoformat()
        for r in readings.select(F.to_date("timestamp").alias("d")).distinct().collect()
    )
    assert dates == want
    back = batches.read_readings(spark, target)
    assert back.count() == readings.count()
    assert back.columns == readings.columns
    assert batches.read_quarantine(spark, target).collect() == []


def test_a_time_range_opens_only_its_dates(spark, small):
    readings = read_table(spark, small, "sensor_data")
    target = fresh_folder(spark, "range")
    batches.store_batch(readings, spark.createDataFrame([], REJECTED), target, 0)
    times = sorted(r[0] for r in readings.where("timestamp IS NOT NULL").select("timestamp").collect())
    since, until = times[len(times) // 3], times[len(times) // 2]
    found = batches.read_readings(spark, target, since, until)
    assert found.count() == sum(since <= t < until for t in times)
    dates = {f.split("reading_date=")[1][:10] for f in found.inputFiles()}
    assert dates == {t.date().isoformat() for t in times if since.date() <= t.date() <= until.date()}


def test_compaction_keeps_all_readings_and_later_reruns(spark, small):
    target = fresh_folder(spark, "compact")
    readings = read_table(spark, small, "sensor_data").where("id < 600")
    part = lambda i: readings.where(F.col("id") % 4 == i)
    bad = lambda i: spark.createDataFrame([(i, "x", "made up")], REJECTED)
    ids = lambda: sorted(r.id for r in batches.read_readings(spark, target).select("id").collect())
    every = sorted(r.id for r in readings.select("id").collect())
    for i in range(4):
        batches.store_batch(part(i), bad(i), target, i)
    files = len(batches.read_readings(spark, target).inputFiles())
    assert batches.compact(spark, target, folders=2) and ids() == every
    assert len(batches.read_readings(spark, target).inputFiles()) < files / 2
    assert batches.read_quarantine(spark, target).count() == 4
    # Batches are replaced and added after they were merged, and merged again.
    batches.store_batch(part(1).limit(0), bad(1).limit(0), target, 1)
    batches.store_batch(part(1), bad(9), target, 9)
    for _ in range(3):
        assert ids() == every
        assert sorted(r.msg_offset for r in batches.read_quarantine(spark, target).collect()) == [0, 2, 3, 9]
        assert batches.compact(spark, target, folders=1)
    batches.store_batch(part(2).limit(0), bad(2), target, 2)
    assert ids() == [i for i in every if i % 4 != 2]
    # Merged and replaced folders may go after a while; what is read stays.
    unused = batches.unused_folders(spark, target, seconds=-1)
    read = batches.read_readings(spark, target).inputFiles()
    assert unused and not any(folder in file for folder in unused for file in read)
    assert batches.unused_folders(spark, target) == []


def test_a_batch_stored_during_a_compaction_is_kept(spark, small, monkeypatch):
    target = fresh_folder(spark, "during")
    readings = read_table(spark, small, "sensor_data").where("id < 50")
    none = spark.createDataFrame([], REJECTED)
    batches.store_batch(readings, none, target, 0)
    write, calls = batches._write_readings, []

    def slow(dated, location, folder):
        if not calls:
            calls.append(1)
            batches.store_batch(readings, none, target, 1)
        return write(dated, location, folder)

    monkeypatch.setattr(batches, "_write_readings", slow)
    assert batches.compact(spark, target, folders=0)
    for _ in range(3):
        assert batches.read_readings(spark, target).count() == 2 * readings.count()
        assert batches.compact(spark, target, folders=0)


def test_a_rerun_replaces_the_whole_batch(spark, small):
    target = fresh_folder(spark, "rerun")
    messages = read_table(spark, small, "telemetry_messages")
    machines = read_table(spark, small, "machines")
    fleets = [machines, machines.limit(3), machines.limit(0), machines]
    for fleet in fleets:
        jobs.ingest_batch(messages, fleet, target, 0, time="event")
        stored = batches.read_readings(spark, target).count()
        assert stored + batches.read_quarantine(spark, target).count() == messages.count()
    assert stored > 0


def test_sources_that_share_a_target_keep_their_batches(spark, small):
    target = fresh_folder(spark, "shared")
    readings = read_table(spark, small, "sensor_data")
    none = spark.createDataFrame([], REJECTED)
    for source in ("north", "south", "south"):
        batches.store_batch(readings, none, target, 0, source)
    assert batches.read_readings(spark, target).count() == 2 * readings.count()


def test_an_unpublished_attempt_is_not_read(spark, small):
    target = fresh_folder(spark, "killed")
    readings = read_table(spark, small, "sensor_data")
    broken = spark.createDataFrame([(1, "x")], "msg_offset long, value string").withColumn(
        "reason", F.raise_error(F.lit("made to fail"))
    )
    with pytest.raises(Exception, match="made to fail"):
        batches.store_batch(readings, broken, target, 0)
    assert batches.read_readings(spark, target).count() == 0


def test_landed_files_follow_the_order_column(spark, small):
    readings = read_table(spark, small, "sensor_data")
    folder = land_in_order(readings, fresh_folder(spark, "landing"), "id", 5)
    files = [f for f in os.listdir(folder) if f.startswith("part-")]
    by_time = sorted(files, key=lambda f: os.path.getmtime(os.path.join(folder, f)))
    ranges = []
    for f in by_time:
        ids = pq.read_table(os.path.join(folder, f), columns=["id"]).column("id").to_pylist()
        if ids:
            ranges.append((min(ids), max(ids)))
    assert ranges == sorted(ranges)
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert sum(pq.read_metadata(os.path.join(folder, f)).num_rows for f in files) == readings.count()
