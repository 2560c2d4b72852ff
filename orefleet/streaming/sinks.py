"""Streaming sinks that survive restarts without losing or repeating output.

Append-only results go to the Parquet file sink, whose own commit log makes it exactly-once.
Results that change over time (running counts, latest state) are written by ``foreachBatch`` as a
changelog: every micro-batch adds its changed rows, and the current value of a key is its row from the
last batch. A batch replayed after a failure gives the same rows again, which changes no value.

Batches are numbered anew by each checkpoint. Each new checkpoint on a changelog therefore begins an epoch,
and later epochs win. After every ``SNAPSHOT_BATCHES`` batches the current values are written as a
snapshot, so readers open that and at most as many batches, however long the stream has run.

Layout of a changelog::

    <id>/...                                  rows of one attempt to write a batch or a snapshot
    _changes/<epoch>/<batch // SNAPSHOT_BATCHES>/<batch>-<id>
    _snapshots/<epoch>-<batch // SNAPSHOT_BATCHES>-<id>

Only folders named by these empty marker files are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orefleet.sources import tables

SNAPSHOT_BATCHES = 100
VERSION = ["epoch", "batch"]


def trigger_args(available_now: bool, interval: str) -> dict:
    return {"availableNow": True} if available_now else {"processingTime": interval}


def start_append(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "5 seconds",
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet table (exactly-once through the file sink's log)."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**trigger_args(available_now, interval))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _epoch(spark: SparkSession, path: str, checkpoint: str) -> int:
    """The checkpoint's epoch in this changelog; a checkpoint that has none yet begins a new one."""
    prefix = "changelog-epoch-"
    names = tables.list_names(spark, checkpoint)
    held = [int(n.removeprefix(prefix)) for n in names if n.startswith(prefix)]
    if held:
        return max(held)
    epoch = max(map(int, tables.list_names(spark, f"{path}/_changes")), default=-1) + 1
    tables.write_new_text(spark, f"{checkpoint}/{prefix}{epoch}", "")
    return epoch


def _add(rows: DataFrame, path: str, marker: str) -> None:
    name = uuid.uuid4().hex
    rows.write.parquet(f"{path}/{name}")
    tables.write_new_text(rows.sparkSession, f"{path}/{marker}-{name}", "")


def changelog_writer(path: str, keys: list[str], epoch: int) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that adds each batch's changed rows to a changelog."""

    def write(batch: DataFrame, batch_id: int) -> None:
        part, place = divmod(batch_id, SNAPSHOT_BATCHES)
        versioned = batch.withColumns({"epoch": F.lit(epoch), "batch": F.lit(batch_id).cast("long")})
        _add(versioned, path, f"_changes/{epoch}/{part}/{batch_id}")
        if batch_id >= 0 and place == SNAPSHOT_BATCHES - 1:
            _add(_current(batch.sparkSession, path, keys), path, f"_snapshots/{epoch}-{part}")

    return write


def start_changelog(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    keys: list[str],
    available_now: bool = False,
    interval: str = "5 seconds",
    name: str | None = None,
) -> StreamingQuery:
    """Run an aggregating stream in update mode into a changelog table with one value per ``keys``.

    An empty first batch keeps the columns, so that the changelog can be read before any change.
    """
    spark, path = stream.sparkSession, path.rstrip("/")
    epoch = _epoch(spark, path, checkpoint.rstrip("/"))
    write = changelog_writer(path, keys, epoch)
    if not tables.path_exists(spark, f"{path}/_changes/{epoch}"):
        write(spark.createDataFrame([], stream.schema), -1)
    writer = (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .trigger(**trigger_args(available_now, interval))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _current(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current rows of a changelog with the version that wrote them."""
    snapshots = [n.split("-") for n in tables.list_names(spark, f"{path}/_snapshots")]
    last, folders = (-1, -1), []
    if snapshots:
        *last, folder = max((int(e), int(part), folder) for e, part, folder in snapshots)
        folders = [folder]
    for epoch in map(int, tables.list_names(spark, f"{path}/_changes")):
        parts = tables.list_names(spark, f"{path}/_changes/{epoch}") if epoch >= last[0] else []
        for part in parts:
            if (epoch, int(part)) > tuple(last):
                names = tables.list_names(spark, f"{path}/_changes/{epoch}/{part}")
                folders += [n.rpartition("-")[2] for n in names]
    changes = spark.read.parquet(*(f"{path}/{folder}" for folder in folders))
    others = [c for c in changes.columns if c not in keys]
    newest = F.max_by(F.struct(*others), F.struct(*VERSION))
    return changes.groupBy(*keys).agg(newest.alias("_v")).select(*keys, "_v.*")


def read_changelog(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of every key of a changelog: its row from the last batch of the last epoch.

    A max-by aggregation, partially aggregated before the shuffle.
    """
    return _current(spark, path.rstrip("/"), keys).drop(*VERSION)
