"""Continuous versions of the fleet queries, on Structured Streaming.

Each ``start_*`` function takes a streaming frame of readings (or raw messages), starts the query
with a checkpoint, and returns the running :class:`StreamingQuery`; each ``read_*`` function reads
the current result back from the sink. Windows are in reading (event) time and watermarked three
days behind the newest reading, the greatest lateness of delivered readings, so late readings
still count in their own window while state older than that is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orefleet.functions.columns import is_alert
from orefleet.functions.tasks import ship_by_value
from orefleet.operators import breaches, similarity
from orefleet.plans import jobs
from orefleet.schemas import METRIC_NAMES
from orefleet.sources import batches
from orefleet.streaming import sinks

ship_by_value(__name__)

LATENESS = "3 days"
ALERT_INTERVAL = "5 seconds"


def _windowed(readings: DataFrame, length: str) -> DataFrame:
    return readings.filter(F.col("timestamp").isNotNull()).withWatermark(
        "timestamp", LATENESS
    ).withColumn("w", F.window("timestamp", length))


# Alerts --------------------------------------------------------------------------------------


def start_alerts(
    readings: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Copy alert readings (id, machine_id, timestamp, alert_label) into a small alerts table,
    on a trigger every 5 seconds. Stateless; late readings are kept whatever their time."""
    alerts = readings.filter(is_alert()).select("id", "machine_id", "timestamp", "alert_label")
    return sinks.start_append(alerts, path, checkpoint, available_now, ALERT_INTERVAL)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


# Running aggregates --------------------------------------------------------------------------


def start_anomaly_counts(
    readings: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Running alert counts per (machine_id, alert_label); a null machine is its own group."""
    counts = (
        readings.filter(is_alert())
        .groupBy("machine_id", "alert_label")
        .agg(F.count(F.lit(1)).alias("nombre_alertes"))
    )
    return sinks.start_changelog(
        counts, path, checkpoint, ["machine_id", "alert_label"], available_now
    )


def start_latest_readings(
    readings: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Latest reading per machine (greatest timestamp, then id; null times lowest), kept up to
    date whatever the arrival order: a late reading never replaces a newer one."""
    latest = (
        readings.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.max(F.struct("timestamp", "id", "alert_label")).alias("r"))
        .select("machine_id", "r.id", "r.timestamp", "r.alert_label")
    )
    return sinks.start_changelog(latest, path, checkpoint, ["machine_id"], available_now)


def start_alert_counts_hourly(
    readings: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Readings and alert readings per hour of reading time; window state is kept until three
    days past the newest reading time."""
    counts = (
        _windowed(readings, "1 hour")
        .groupBy("w")
        .agg(F.count(F.lit(1)).alias("readings"), F.count_if(is_alert()).alias("alerts"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "readings",
            "alerts",
        )
    )
    return sinks.start_changelog(counts, path, checkpoint, ["window_start"], available_now)


def start_approx_online_machines(
    readings: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    lg_config_k: int = 12,
) -> StreamingQuery:
    """Estimated distinct machines per hour of reading time, with bounded state per window.

    Each window keeps a DataSketches HLL sketch of 2**lg_config_k registers at most (about 4 KB
    at the default 12; relative standard error 1.6%, so a 10% error on a window is over six
    standard errors away). Small windows stay in the sketch's list and set modes, which count
    them exactly. The sketch is one binary aggregation buffer, so the streaming aggregation stays
    in generated code.
    """
    counts = (
        _windowed(readings.filter(F.col("machine_id").isNotNull()), "1 hour")
        .groupBy("w")
        .agg(F.hll_sketch_agg("machine_id", lg_config_k).alias("sketch"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            F.hll_sketch_estimate("sketch").alias("machines"),
        )
    )
    return sinks.start_changelog(counts, path, checkpoint, ["window_start"], available_now)


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    return sinks.read_changelog(spark, path, keys)


def start_online_machines(
    readings: DataFrame, path: str, checkpoint: str, available_now: bool = False
) -> StreamingQuery:
    """Distinct machines per two-minute window of reading time, exactly.

    The stream appends each (window, machine) pair once while it is within the watermark: the
    deduplication state of a pair expires three days after its reading time, so state stays
    bounded on an endless stream. A pair seen again after that is appended again, which the
    distinct count of :func:`read_online_machines` absorbs.
    """
    pairs = (
        _windowed(readings.filter(F.col("machine_id").isNotNull()), "2 minutes")
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "machine_id",
            "timestamp",
        )
        .dropDuplicatesWithinWatermark(["window_start", "window_end", "machine_id"])
        .drop("timestamp")
    )
    return sinks.start_append(pairs, path, checkpoint, available_now)


def read_online_machines(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.parquet(path)
        .groupBy("window_start", "window_end")
        .agg(F.count_distinct("machine_id").alias("online_machines"))
    )


# Checks against static tables ----------------------------------------------------------------


def start_threshold_breaches(
    readings: DataFrame,
    machines: DataFrame,
    configs: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Flag breaches of configured limits as readings arrive (stream-static join with the
    per-machine limits, broadcast when their bounded count proves them small)."""
    limits = breaches.machine_limits(machines, configs)
    joined = readings.select("id", "machine_id", *METRIC_NAMES).join(limits, "machine_id", "inner")
    rows = joined.select("id", "machine_id", F.inline(breaches.breach_slots())).filter(
        F.col("limit_name").isNotNull()
    )
    return sinks.start_append(rows, path, checkpoint, available_now)


def start_similarity_alerts(
    readings: DataFrame,
    signatures: DataFrame,
    path: str,
    checkpoint: str,
    available_now: bool = False,
    threshold: float = similarity.DEFAULT_THRESHOLD,
) -> StreamingQuery:
    """Match every arriving reading against a fixed signature set and append one alert per
    close match. The matrix of signatures is read before the stream starts."""
    alerts = similarity.similarity_alerts(readings, signatures, threshold)
    return sinks.start_append(alerts, path, checkpoint, available_now)


# Ingest --------------------------------------------------------------------------------------


def start_ingest(
    messages: DataFrame,
    machines: DataFrame,
    target: str,
    checkpoint: str,
    available_now: bool = False,
    interval: str = "10 seconds",
    time: str = "ingest",
    source: str | None = None,
) -> StreamingQuery:
    """Decode, validate and store raw messages continuously.

    Each micro-batch runs the batch ingest under its own batch id: accepted readings go to
    ``sensor_data`` and rejected messages to ``quarantine``, both replacing only that batch, so a
    batch replayed after a restart writes no extra rows and a bad message never stops the stream.
    Streams that share a target are told apart by ``source``, by default the checkpoint folder.
    """
    machines = machines.persist()

    def ingest_micro_batch(batch: DataFrame, batch_id: int) -> None:
        jobs.ingest_batch(batch, machines, target, batch_id, time, source or checkpoint)

    return (
        messages.writeStream.foreachBatch(ingest_micro_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**sinks.trigger_args(available_now, interval))
        .start()
    )


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return batches.read_readings(spark, target)



# SQL stating the final result of each continuous query over the whole readings table.

_ALERT = "alert_label IS NOT NULL AND alert_label <> 'Normal'"

STREAM_ALERTS_SQL = f"""
SELECT id, machine_id, timestamp, alert_label FROM sensor_data WHERE {_ALERT}
"""

STREAM_ANOMALY_COUNTS_SQL = f"""
SELECT machine_id, alert_label, count(*) AS nombre_alertes
FROM sensor_data WHERE {_ALERT} GROUP BY machine_id, alert_label
"""

STREAM_LATEST_READINGS_SQL = """
SELECT machine_id, id, timestamp, alert_label FROM (
  SELECT machine_id, id, timestamp, alert_label,
         row_number() OVER (PARTITION BY machine_id ORDER BY timestamp DESC NULLS LAST, id DESC)
           AS rn
  FROM sensor_data WHERE machine_id IS NOT NULL
) WHERE rn = 1
"""

STREAM_ALERT_COUNTS_HOURLY_SQL = f"""
SELECT to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(timestamp) / 3600) * 3600 + 3600) AS window_end,
       count(*) AS readings,
       count(*) FILTER (WHERE {_ALERT}) AS alerts
FROM sensor_data WHERE timestamp IS NOT NULL
GROUP BY 1, 2
"""

STREAM_ONLINE_MACHINES_SQL = """
SELECT to_timestamp(floor(epoch(timestamp) / 120) * 120) AS window_start,
       to_timestamp(floor(epoch(timestamp) / 120) * 120 + 120) AS window_end,
       count(DISTINCT machine_id) AS online_machines
FROM sensor_data WHERE timestamp IS NOT NULL AND machine_id IS NOT NULL
GROUP BY 1, 2
"""
