"""Streaming reports over a folder of tables.

Each function replays a stored table into a fresh landing folder (in id or offset order), runs the
continuous query on it until everything available is processed, and returns the sink's final state. The same ``start_*`` functions run unchanged against a live
landing folder with a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orefleet.operators import similarity
from orefleet.session import fresh_folder
from orefleet.sources import tables
from orefleet.sources.tables import read_table
from orefleet.streaming import queries as SQ
from orefleet.streaming.sources import land_in_order, read_message_stream, read_readings_stream

# A replayed table lands in files of this size, or one per task slot if it is small.
FILE_BYTES = 128 << 20


def _land(spark: SparkSession, location: str, name: str, order_by: str, folder: str) -> str:
    size = tables.size(spark, tables.table_path(location, name))
    files = max(spark.sparkContext.defaultParallelism, size // FILE_BYTES + 1)
    return land_in_order(read_table(spark, location, name), folder, order_by, files)


def _replay(
    spark: SparkSession,
    location: str,
    name: str,
    start: Callable[[DataFrame, str, str], StreamingQuery],
) -> str:
    work = fresh_folder(spark, name)
    stream = read_readings_stream(
        spark, _land(spark, location, "sensor_data", "id", f"{work}/landing")
    )
    query = start(stream, f"{work}/out", f"{work}/checkpoint")
    query.awaitTermination()
    return f"{work}/out"


def stream_alerts(spark: SparkSession, location: str) -> DataFrame:
    out = _replay(
        spark, location, "stream_alerts",
        lambda s, p, c: SQ.start_alerts(s, p, c, available_now=True),
    )
    return SQ.read_appended(spark, out)


def stream_anomaly_counts(spark: SparkSession, location: str) -> DataFrame:
    out = _replay(
        spark, location, "stream_anomaly_counts",
        lambda s, p, c: SQ.start_anomaly_counts(s, p, c, available_now=True),
    )
    return SQ.read_latest(spark, out, ["machine_id", "alert_label"])


def stream_latest_readings(spark: SparkSession, location: str) -> DataFrame:
    out = _replay(
        spark, location, "stream_latest_readings",
        lambda s, p, c: SQ.start_latest_readings(s, p, c, available_now=True),
    )
    return SQ.read_latest(spark, out, ["machine_id"])


def stream_alert_counts_hourly(spark: SparkSession, location: str) -> DataFrame:
    out = _replay(
        spark, location, "stream_alert_counts_hourly",
        lambda s, p, c: SQ.start_alert_counts_hourly(s, p, c, available_now=True),
    )
    return SQ.read_latest(spark, out, ["window_start"]).select(
        "window_start", "window_end", "readings", "alerts"
    )


def approx_online_machines(spark: SparkSession, location: str) -> DataFrame:
    out = _replay(
        spark, location, "approx_online_machines",
        lambda s, p, c: SQ.start_approx_online_machines(s, p, c, available_now=True),
    )
    return SQ.read_latest(spark, out, ["window_start"]).select(
        "window_start", "window_end", "machines"
    )


def stream_online_machines(spark: SparkSession, location: str) -> DataFrame:
    out = _replay(
        spark, location, "stream_online_machines",
        lambda s, p, c: SQ.start_online_machines(s, p, c, available_now=True),
    )
    return SQ.read_online_machines(spark, out)


def stream_threshold_breaches(spark: SparkSession, location: str) -> DataFrame:
    machines = read_table(spark, location, "machines")
    configs = read_table(spark, location, "machine_configurations")
    out = _replay(
        spark, location, "stream_threshold_breaches",
        lambda s, p, c: SQ.start_threshold_breaches(s, machines, configs, p, c, available_now=True),
    )
    return SQ.read_appended(spark, out)


def stream_similarity_alerts(spark: SparkSession, location: str) -> DataFrame:
    signatures = similarity.build_signatures(read_table(spark, location, "sensor_data"))
    out = _replay(
        spark, location, "stream_similarity_alerts",
        lambda s, p, c: SQ.start_similarity_alerts(s, signatures, p, c, available_now=True),
    )
    return SQ.read_appended(spark, out)


def ingest_messages_stream(spark: SparkSession, location: str) -> DataFrame:
    work = fresh_folder(spark, "ingest_stream")
    landing = _land(spark, location, "telemetry_messages", "msg_offset", f"{work}/landing")
    query = SQ.start_ingest(
        read_message_stream(spark, landing),
        read_table(spark, location, "machines"),
        f"{work}/store",
        f"{work}/checkpoint",
        available_now=True,
    )
    query.awaitTermination()
    return SQ.read_ingested(spark, f"{work}/store")
