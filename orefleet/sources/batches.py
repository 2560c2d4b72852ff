"""Ingest batches: readings and rejected messages that are stored and published together.

Every attempt to store a batch writes both tables to folders of its own and then publishes them by a
marker file. A rerun replaces the whole batch, whatever dates or rejects it holds this time, and an
attempt that dies half-way is never seen. One writer at a time stores the batches of a source.

:func:`compact` merges what many batches hold of a date into one folder, and publishes a snapshot: one file
that names, for every date, its folders. Readers take the newest snapshot and the batches since, and
open only the folders of the dates they ask for.

Layout under the location::

    sensor_data.parquet/<attempt>/reading_date=<UTC date>/...
    quarantine.parquet/<attempt>/...
    _batches/<generation>/<batch>-<number>-<attempt>
    _snapshots/<generation>
    _known/<id>/...            the newest attempt of every batch in a snapshot

A marker lies in the folder of the snapshot that was newest when it was written. While it is written,
one more snapshot may appear; readers therefore also look into the folder of the snapshot before.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections import defaultdict
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orefleet import schemas
from orefleet.functions.columns import utc_date
from orefleet.sources import tables

READINGS, QUARANTINE = "sensor_data", "quarantine"
QUARANTINE_SCHEMA = (
    StructType().add("msg_offset", "long").add("value", "string").add("reason", "string")
)
DATE = "reading_date="


@dataclass
class _Stored:
    """What a location holds: folders of readings by date, folders of rejects, and attempts inside
    them that a rerun has replaced."""

    generation: int
    dates: dict[str, list[str]]
    rejected: list[str]
    replaced: list[str]
    #: Markers since the snapshot before, the newest number and attempt of their batches, and the
    #: table that has those of all other batches.
    markers: list[str]
    newest: dict[str, tuple[int, str]]
    known: str | None


def _snapshot(spark: SparkSession, location: str) -> tuple[int, dict]:
    names = tables.list_names(spark, f"{location}/_snapshots")
    for generation in sorted(map(int, names), reverse=True):
        try:
            return generation, json.loads(tables.read_text(spark, f"{location}/_snapshots/{generation}"))
        except json.JSONDecodeError:  # still being written, or its writer died
            continue
    return 0, {"before": 0, "dates": {}, "rejected": [], "replaced": [], "markers": [], "known": None}


def _stored(spark: SparkSession, location: str) -> _Stored:
    generation, snapshot = _snapshot(spark, location)
    dates, replaced = defaultdict(list, snapshot["dates"]), set(snapshot["replaced"])
    rejected, markers, batches = list(snapshot["rejected"]), [], defaultdict(list)
    for folder in sorted({snapshot["before"], generation}):
        for name in tables.list_names(spark, f"{location}/_batches/{folder}"):
            markers.append(name)
            if name in snapshot["markers"]:
                continue
            text = tables.read_text(spark, f"{location}/_batches/{folder}/{name}").split("\n")
            if text[-1] == "complete":
                batch, number, attempt = name.split("-")
                batches[batch].append((int(number), attempt, text[0], text[1:-1]))
    newest = {}
    for batch, attempts in batches.items():
        number, attempt, _, held = max(attempts)
        newest[batch] = (number, attempt)
        replaced.update(a[2] for a in attempts if a[2])
        for date in held:
            if attempt not in dates[date]:
                dates[date].append(attempt)
        if attempt not in rejected:
            rejected.append(attempt)
    kept = lambda folders: [f for f in folders if f not in replaced]
    return _Stored(
        generation,
        {date: kept(folders) for date, folders in dates.items() if kept(folders)},
        kept(rejected),
        sorted(replaced),
        markers,
        newest,
        snapshot["known"],
    )


def _known(spark: SparkSession, location: str, stored: _Stored) -> DataFrame:
    schema = "batch string, number int, attempt string"
    if stored.known is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{location}/_known/{stored.known}")


def _publish(spark: SparkSession, location: str, batch: str, attempt: str, dates: list[str]) -> None:
    while True:
        stored = _stored(spark, location)
        before = stored.newest.get(batch)
        if before is None:
            last = _known(spark, location, stored).where(F.col("batch") == batch).first()
            before = (last.number, last.attempt) if last else (0, "")
        if before[1] != attempt:
            name = f"{batch}-{before[0] + 1}-{attempt}"
            text = "\n".join([before[1], *dates, "complete"])
            tables.write_new_text(spark, f"{location}/_batches/{stored.generation}/{name}", text)
        if _snapshot(spark, location)[0] == stored.generation:
            return


def store_batch(
    readings: DataFrame, rejected: DataFrame, location: str, batch_id: int | str, source: str = ""
) -> None:
    """Store one batch; a batch of the same ``source`` and ``batch_id`` is replaced as a whole.

    Readings are range-partitioned on (date, machine, time) and sorted, so one busy date or machine
    spreads over several balanced files and row-group statistics stay tight.
    """
    spark, location = readings.sparkSession, location.rstrip("/")
    attempt = uuid.uuid4().hex
    dated = readings.withColumn("reading_date", utc_date("timestamp"))
    dates = _write_readings(dated.withColumn("attempt", F.lit(attempt)), location, attempt)
    folder = f"{tables.table_path(location, QUARANTINE)}/{attempt}"
    rejected.select(*QUARANTINE_SCHEMA.names, F.lit(attempt).alias("attempt")).write.parquet(folder)
    batch = hashlib.sha256(f"{source}\n{batch_id}".encode()).hexdigest()
    _publish(spark, location, batch, attempt, dates)


def _write_readings(dated: DataFrame, location: str, folder: str) -> list[str]:
    order = ["reading_date", "machine_id", "timestamp"]
    path = f"{tables.table_path(location, READINGS)}/{folder}"
    dated.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy(
        "reading_date"
    ).parquet(path)
    names = tables.list_names(dated.sparkSession, path)
    return [n.removeprefix(DATE) for n in names if n.startswith(DATE)]


def _rows(
    spark: SparkSession, location: str, name: str, folders: list[str], schema: StructType, stored: _Stored
) -> DataFrame:
    """Rows of folders, without those of attempts that a rerun has replaced."""
    schema = StructType([*schema.fields]).add("attempt", "string")
    if not folders:
        return spark.createDataFrame([], schema)
    root = tables.table_path(location, name)
    rows = spark.read.schema(schema).parquet(*(f"{root}/{folder}" for folder in folders))
    return rows.where(~F.col("attempt").isin(stored.replaced)) if stored.replaced else rows


def _folders(stored: _Stored, dates) -> list[str]:
    return [f"{folder}/{DATE}{date}" for date in dates for folder in stored.dates[date]]


def read_readings(
    spark: SparkSession,
    location: str,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Stored readings, from ``since`` (included) to ``until`` (excluded) where given.

    A time range opens only the folders of its dates; it leaves out readings without a time.
    """
    location = location.rstrip("/")
    stored = _stored(spark, location)
    dates = set(stored.dates)
    day = lambda time: time.astimezone(dt.timezone.utc).date().isoformat()
    if since is not None:
        dates = {d for d in dates if d[0].isdigit() and d >= day(since)}
    if until is not None:
        dates = {d for d in dates if d[0].isdigit() and d <= day(until)}
    rows = _rows(spark, location, READINGS, _folders(stored, sorted(dates)), schemas.SENSOR_DATA, stored)
    if since is not None:
        rows = rows.where(F.col("timestamp") >= F.lit(since))
    if until is not None:
        rows = rows.where(F.col("timestamp") < F.lit(until))
    return rows.select(schemas.SENSOR_DATA.names)


def read_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Rejected messages with their reason."""
    location = location.rstrip("/")
    stored = _stored(spark, location)
    rows = _rows(spark, location, QUARANTINE, stored.rejected, QUARANTINE_SCHEMA, stored)
    return rows.select(QUARANTINE_SCHEMA.names)


def compact(spark: SparkSession, location: str, folders: int = 8) -> bool:
    """Merge the folders of every date that has more than ``folders`` of them, and publish a snapshot.

    Batches may be stored and read meanwhile; those that this run does not see stay as they are. If two
    runs overlap, the one that is later changes nothing and returns False.
    """
    location = location.rstrip("/")
    stored = _stored(spark, location)
    crowded = [d for d, held in stored.dates.items() if len(held) > folders]
    dates, merged = dict(stored.dates), uuid.uuid4().hex
    if crowded:
        rows = _rows(spark, location, READINGS, _folders(stored, crowded), schemas.SENSOR_DATA, stored)
        written = _write_readings(
            rows.withColumn("reading_date", utc_date("timestamp")), location, merged
        )
        dates = {d: held for d, held in dates.items() if d not in crowded} | {d: [merged] for d in written}
    rejected = stored.rejected
    if len(rejected) > folders:
        rows = _rows(spark, location, QUARANTINE, rejected, QUARANTINE_SCHEMA, stored)
        rows.write.parquet(f"{tables.table_path(location, QUARANTINE)}/{merged}")
        rejected = [merged]
    known = _known(spark, location, stored)
    fresh = spark.createDataFrame([(b, *n) for b, n in stored.newest.items()], known.schema)
    known.join(fresh, "batch", "left_anti").unionByName(fresh).write.parquet(f"{location}/_known/{merged}")
    content = {
        "before": stored.generation,
        "dates": dates,
        "rejected": rejected,
        "replaced": stored.replaced,
        "markers": stored.markers,
        "known": merged,
    }
    taken = [*map(int, tables.list_names(spark, f"{location}/_snapshots")), stored.generation]
    if _snapshot(spark, location)[0] != stored.generation:
        return False
    try:
        tables.write_new_text(spark, f"{location}/_snapshots/{max(taken) + 1}", json.dumps(content))
    except Py4JJavaError:
        if _snapshot(spark, location)[0] == stored.generation:
            raise
        return False
    return True


def unused_folders(spark: SparkSession, location: str, seconds: float = 7 * 86_400) -> list[str]:
    """Folders of merged, replaced and failed attempts that are older than ``seconds``.

    No reader that starts now opens them. They are only listed; removing them is up to whoever sets
    how long the longest reader may run.
    """
    location = location.rstrip("/")
    stored = _stored(spark, location)
    used = {f for held in stored.dates.values() for f in held} | set(stored.rejected)
    return [
        f"{root}/{name}"
        for root in (tables.table_path(location, t) for t in (READINGS, QUARANTINE))
        for name in tables.list_names(spark, root)
        if name not in used and tables.age(spark, f"{root}/{name}") > seconds
    ]
