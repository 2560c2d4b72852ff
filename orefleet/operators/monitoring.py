"""Monitoring queries over the readings: latest state, per-machine statistics and trailing windows.

Trailing windows are closed intervals ``[as_of - window, as_of]``. ``as_of`` defaults to the time of
the newest alert reading, computed as a scalar subquery, so results do not depend on the wall clock
and replay identically.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orefleet.functions.columns import (
    exact_mean,
    is_alert,
    scaled_to_double,
    shown_label,
    utc_hour,
    utc_time,
    zero_if_null,
)
from orefleet.functions.joins import lookup

DEFAULT_TEMP_LIMIT = 85.0


def newest_alert_time(readings: DataFrame) -> Column:
    """Scalar subquery: the greatest timestamp among alert readings."""
    return readings.filter(is_alert()).agg(F.max("timestamp")).scalar()


def _as_of(readings: DataFrame, as_of) -> Column:
    if as_of is None:
        return newest_alert_time(readings)
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        return utc_time(as_of)
    if isinstance(as_of, dt.datetime):
        return F.lit(as_of)
    raise TypeError(f"as_of must be a Column, datetime or string, not {type(as_of)}")


def in_window(as_of: Column, window: str, ts: str = "timestamp") -> Column:
    """``as_of - window <= ts <= as_of``; ``window`` is an interval such as '15 minutes'."""
    return F.col(ts).between(as_of - F.expr(f"INTERVAL {window}"), as_of)


def latest_by_machine(readings: DataFrame, *cols: str) -> DataFrame:
    """Newest reading of each non-null machine_id: greatest timestamp, then greatest id.

    A null timestamp ranks below any time. This is a max over a struct, so Spark aggregates it
    partially before the shuffle: a machine holding a large share of all readings costs one
    partial row per input partition, not a skewed task.
    """
    newest = F.max(F.struct("timestamp", "id", *cols)).alias("newest")
    return (
        readings.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(newest)
        .select("machine_id", "newest.*")
    )


def latest_readings(
    readings: DataFrame, machines: DataFrame, configs: DataFrame
) -> DataFrame:
    """Latest state of each registered machine that has reported.

    Gives the newest reading's time, oil temperature and cycle speed (0 when null), the machine's
    status, the reading's label ('Normal' when null or empty) and the temperature limit of the
    machine's (type, brand) configuration, 85 when there is none.
    """
    latest = latest_by_machine(readings, "oil_temp_c", "cycle_speed_s", "alert_label")
    fleet = machines.select("machine_id", "type_id", "brand_id", "status")
    limits = configs.select("type_id", "brand_id", "temp_threshold_max")
    joined = latest.join(fleet, "machine_id", "inner")
    joined = lookup(joined, limits, ["type_id", "brand_id"], "left")
    return joined.select(
        "machine_id",
        "timestamp",
        zero_if_null("oil_temp_c").alias("temp"),
        zero_if_null("cycle_speed_s").alias("speed"),
        "status",
        shown_label("alert_label").alias("alert_label"),
        F.coalesce(
            F.col("temp_threshold_max").cast("double"), F.lit(DEFAULT_TEMP_LIMIT)
        ).alias("temp_max"),
    )


LATEST_READINGS_SQL = """
WITH ranked AS (
  SELECT s.*, row_number() OVER (
    PARTITION BY machine_id ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
  FROM sensor_data s WHERE machine_id IS NOT NULL
)
SELECT r.machine_id, r.timestamp,
       coalesce(CAST(r.oil_temp_c AS DOUBLE), 0) AS temp,
       coalesce(CAST(r.cycle_speed_s AS DOUBLE), 0) AS speed,
       m.status,
       CASE WHEN r.alert_label IS NULL OR r.alert_label = '' THEN 'Normal'
            ELSE r.alert_label END AS alert_label,
       coalesce(CAST(c.temp_threshold_max AS DOUBLE), 85.0) AS temp_max
FROM ranked r
JOIN machines m ON m.machine_id = r.machine_id
LEFT JOIN machine_configurations c ON c.type_id = m.type_id AND c.brand_id = m.brand_id
WHERE r.rn = 1
"""


def _mean(metric: str, scale: int) -> Column:
    scaled = exact_mean(F.col(f"sum_{metric}"), F.col(f"n_{metric}"), scale, 2)
    return F.coalesce(scaled_to_double(scaled, 2), F.lit(0.0))


def machine_stats(readings: DataFrame, machine_id: str | None = None) -> DataFrame:
    """Per machine over all its history: count, mean and max oil temperature and vibration,
    mean fuel use and alert count.

    Means are exact means rounded half away from zero to 2 decimals; a metric with no value gives
    0. ``machine_id`` restricts the result to one machine (the filter reaches the Parquet scan).
    """
    df = readings.filter(F.col("machine_id").isNotNull())
    if machine_id is not None:
        df = df.filter(F.col("machine_id") == F.lit(machine_id))
    sums = []
    for m in ("oil_temp_c", "vibration_rms_mm_s", "fuel_consumption_lh"):
        sums += [F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]
    agg = df.groupBy("machine_id").agg(
        F.count(F.lit(1)).alias("total_records"),
        *sums,
        F.max("oil_temp_c").alias("max_oil"),
        F.max("vibration_rms_mm_s").alias("max_vib_raw"),
        F.count_if(is_alert()).alias("alerts_count"),
    )
    return agg.select(
        "machine_id",
        "total_records",
        _mean("oil_temp_c", 2).alias("avg_temp"),
        zero_if_null("max_oil").alias("max_temp"),
        _mean("vibration_rms_mm_s", 4).alias("avg_vib"),
        zero_if_null("max_vib_raw").alias("max_vib"),
        _mean("fuel_consumption_lh", 2).alias("avg_fuel"),
        "alerts_count",
    )


def _sql_mean(metric: str, scale: int) -> str:
    # Exact mean rounded half away from zero to 2 decimals, on integers.
    u = f"CAST(sum({metric}) * {10**scale} AS HUGEINT)"
    if scale > 2:
        den = f"(count({metric}) * {10 ** (scale - 2)})"
    else:
        den = f"count({metric})"
    return (
        f"coalesce(CASE WHEN count({metric}) > 0 THEN "
        f"CAST(sign({u}) * ((2 * abs({u}) + {den}) // (2 * {den})) AS DOUBLE) / 100.0 END, 0)"
    )


MACHINE_STATS_SQL = f"""
SELECT machine_id,
       count(*) AS total_records,
       {_sql_mean('oil_temp_c', 2)} AS avg_temp,
       coalesce(CAST(max(oil_temp_c) AS DOUBLE), 0) AS max_temp,
       {_sql_mean('vibration_rms_mm_s', 4)} AS avg_vib,
       coalesce(CAST(max(vibration_rms_mm_s) AS DOUBLE), 0) AS max_vib,
       {_sql_mean('fuel_consumption_lh', 2)} AS avg_fuel,
       count(*) FILTER (WHERE alert_label IS NOT NULL AND alert_label <> 'Normal') AS alerts_count
FROM sensor_data
WHERE machine_id IS NOT NULL
GROUP BY machine_id
"""


def recent_alerts(
    readings: DataFrame, n: int = 5, machine_id: str | None = None
) -> DataFrame:
    """The ``n`` newest alert readings of every machine, rank 1 being the newest.

    Ordered by timestamp descending (nulls last), then id descending. The rank filter lets Spark
    insert a partial per-group limit before the shuffle, so each machine ships at most ``n`` rows
    per input partition.
    """
    df = readings.filter(is_alert() & F.col("machine_id").isNotNull())
    if machine_id is not None:
        df = df.filter(F.col("machine_id") == F.lit(machine_id))
    order = Window.partitionBy("machine_id").orderBy(
        F.col("timestamp").desc_nulls_last(), F.col("id").desc()
    )
    return (
        df.select("machine_id", "id", "timestamp", "alert_label")
        .withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= n)
        .select(
            "machine_id", F.col("rank").cast("int").alias("rank"), "id", "timestamp", "alert_label"
        )
    )


RECENT_ALERTS_SQL = """
SELECT machine_id, CAST(rank AS INTEGER) AS rank, id, timestamp, alert_label FROM (
  SELECT machine_id, id, timestamp, alert_label,
         row_number() OVER (PARTITION BY machine_id
                            ORDER BY timestamp DESC NULLS LAST, id DESC) AS rank
  FROM sensor_data
  WHERE alert_label IS NOT NULL AND alert_label <> 'Normal' AND machine_id IS NOT NULL
) WHERE rank <= 5
"""


def machine_detail(readings: DataFrame, n: int = 5, machine_id: str | None = None) -> DataFrame:
    """machine_stats with each machine's ``n`` newest alerts nested as (time, label), newest first."""
    stats = machine_stats(readings, machine_id)
    alerts = (
        recent_alerts(readings, n, machine_id)
        .groupBy("machine_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "timestamp", "alert_label"))).alias("a"))
        .select(
            "machine_id",
            F.transform(
                "a", lambda x: F.struct(x["timestamp"].alias("time"), x["alert_label"].alias("label"))
            ).alias("recent_alerts"),
        )
    )
    empty = F.array().cast("array<struct<time:timestamp,label:string>>")
    return stats.join(alerts, "machine_id", "left").select(
        *stats.columns, F.coalesce("recent_alerts", empty).alias("recent_alerts")
    )


def ingest_summary(readings: DataFrame) -> DataFrame:
    """Total readings and the newest timestamp (null when there are none)."""
    return readings.agg(
        F.count(F.lit(1)).alias("total_records"), F.max("timestamp").alias("last_update")
    )


INGEST_SUMMARY_SQL = """
SELECT count(*) AS total_records, max(timestamp) AS last_update FROM sensor_data
"""


def alert_count(readings: DataFrame, as_of=None, window: str = "1 hour") -> DataFrame:
    """Number of alert readings in ``[as_of - window, as_of]``, repeated readings counted each time."""
    t = _as_of(readings, as_of)
    return readings.filter(is_alert() & in_window(t, window)).agg(
        F.count(F.lit(1)).alias("recent_alerts")
    ).select(t.alias("as_of"), "recent_alerts")


_AS_OF_SQL = (
    "(SELECT max(timestamp) FROM sensor_data "
    "WHERE alert_label IS NOT NULL AND alert_label <> 'Normal')"
)

ALERT_COUNT_WINDOW_SQL = f"""
SELECT {_AS_OF_SQL} AS as_of, count(*) AS recent_alerts
FROM sensor_data
WHERE alert_label IS NOT NULL AND alert_label <> 'Normal'
  AND timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 1 HOUR AND {_AS_OF_SQL}
"""


def _online(readings: DataFrame, t: Column, window: str) -> Column:
    return (
        readings.filter(in_window(t, window) & F.col("machine_id").isNotNull())
        .agg(F.count_distinct("machine_id"))
        .scalar()
    )


def machine_availability(
    readings: DataFrame, machines: DataFrame, as_of=None, window: str = "2 minutes"
) -> DataFrame:
    """Registered machines (any status) against distinct machines that reported in the window."""
    t = _as_of(readings, as_of)
    return machines.agg(F.count_distinct("machine_id").alias("total_machines")).select(
        t.alias("as_of"),
        "total_machines",
        _online(readings, t, window).alias("online_machines"),
    )


MACHINE_AVAILABILITY_SQL = f"""
SELECT {_AS_OF_SQL} AS as_of,
       (SELECT count(DISTINCT machine_id) FROM machines) AS total_machines,
       (SELECT count(DISTINCT machine_id) FROM sensor_data
        WHERE timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 2 MINUTE AND {_AS_OF_SQL})
         AS online_machines
"""


def fleet_overview(readings: DataFrame, machines: DataFrame, as_of=None) -> DataFrame:
    """One-row dashboard: readings, last update, alerts in the last hour, registered and online
    machines.

    The reading total, last update and alert count come from one pass over the readings; the
    online count scans only the two-minute window.
    """
    t = _as_of(readings, as_of)
    totals = readings.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.max("timestamp").alias("last_update"),
        F.count_if(is_alert() & in_window(t, "1 hour")).alias("recent_alerts"),
    )
    registered = machines.agg(F.count_distinct("machine_id")).scalar()
    return totals.select(
        t.alias("as_of"),
        "total_records",
        "last_update",
        "recent_alerts",
        registered.alias("total_machines"),
        _online(readings, t, "2 minutes").alias("online_machines"),
    )


FLEET_OVERVIEW_SQL = f"""
SELECT {_AS_OF_SQL} AS as_of,
       count(*) AS total_records,
       max(timestamp) AS last_update,
       count(*) FILTER (WHERE alert_label IS NOT NULL AND alert_label <> 'Normal'
         AND timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 1 HOUR AND {_AS_OF_SQL}) AS recent_alerts,
       (SELECT count(DISTINCT machine_id) FROM machines) AS total_machines,
       (SELECT count(DISTINCT machine_id) FROM sensor_data
        WHERE timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 2 MINUTE AND {_AS_OF_SQL})
         AS online_machines
FROM sensor_data
"""

DASHBOARD_PANELS = ("oil_temp_c", "vibration_rms_mm_s", "fuel_consumption_lh")


def metric_series(
    readings: DataFrame,
    start,
    end,
    panels: tuple[str, ...] = DASHBOARD_PANELS,
) -> DataFrame:
    """Raw time series for dashboard panels: one row per reading in ``[start, end]`` and panel.

    ``metric`` is the machine id (the series name), ``value`` the stored measure. The time filter
    is a plain range on the timestamp column, so it reaches the Parquet scan.
    """
    lo = utc_time(start) if isinstance(start, str) else F.lit(start)
    hi = utc_time(end) if isinstance(end, str) else F.lit(end)
    rows = F.array(
        *[
            F.struct(
                F.lit(p).alias("panel"), F.col(p).cast("decimal(12,4)").alias("value")
            )
            for p in panels
        ]
    )
    return (
        readings.filter(F.col("timestamp").between(lo, hi))
        .select("id", "timestamp", "machine_id", F.inline(rows))
        .select(
            "panel",
            "id",
            F.col("timestamp").alias("time"),
            F.col("machine_id").alias("metric"),
            "value",
        )
    )


METRIC_SERIES_SQL = """
SELECT p.panel, s.id, s.timestamp AS time, s.machine_id AS metric,
       CAST(CASE p.panel WHEN 'oil_temp_c' THEN s.oil_temp_c
                         WHEN 'vibration_rms_mm_s' THEN s.vibration_rms_mm_s
                         ELSE s.fuel_consumption_lh END AS DECIMAL(12,4)) AS value
FROM sensor_data s,
     (VALUES ('oil_temp_c'), ('vibration_rms_mm_s'), ('fuel_consumption_lh')) p(panel)
WHERE s.timestamp BETWEEN TIMESTAMPTZ '2026-06-01 00:00:00+00' AND TIMESTAMPTZ '2026-06-02 00:00:00+00'
"""


def active_alerts(readings: DataFrame, as_of=None, window: str = "15 minutes") -> DataFrame:
    """Alert readings of ``[as_of - window, as_of]``, one row per reading."""
    t = _as_of(readings, as_of)
    return readings.filter(is_alert() & in_window(t, window)).select(
        "id", "machine_id", "alert_label", "timestamp"
    )


ACTIVE_ALERTS_SQL = f"""
SELECT id, machine_id, alert_label, timestamp FROM sensor_data
WHERE alert_label IS NOT NULL AND alert_label <> 'Normal'
  AND timestamp BETWEEN {_AS_OF_SQL} - INTERVAL 15 MINUTE AND {_AS_OF_SQL}
"""


def hourly_metric_rollup(readings: DataFrame) -> DataFrame:
    """Per machine and hour of reading time: reading count, mean and max oil temperature and
    vibration, mean fuel use and alert count; the bucketed series behind dashboard panels.

    Hours are aligned to whole UTC hours; readings without a machine or a time are left out.
    Means are exact, rounded half away from zero to 2 decimals, 0 when every value is null.
    Grouping by (machine, hour) spreads a busy machine over its hours, and the aggregation is
    partial before the shuffle.
    """
    df = readings.filter(F.col("machine_id").isNotNull() & F.col("timestamp").isNotNull())
    sums = []
    for m in ("oil_temp_c", "vibration_rms_mm_s", "fuel_consumption_lh"):
        sums += [F.sum(m).alias(f"sum_{m}"), F.count(m).alias(f"n_{m}")]
    agg = df.groupBy("machine_id", utc_hour("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        *sums,
        F.max("oil_temp_c").alias("max_oil"),
        F.max("vibration_rms_mm_s").alias("max_vib_raw"),
        F.count_if(is_alert()).alias("alerts"),
    )
    return agg.select(
        "machine_id",
        "hour_start",
        "readings",
        _mean("oil_temp_c", 2).alias("avg_temp"),
        zero_if_null("max_oil").alias("max_temp"),
        _mean("vibration_rms_mm_s", 4).alias("avg_vib"),
        zero_if_null("max_vib_raw").alias("max_vib"),
        _mean("fuel_consumption_lh", 2).alias("avg_fuel"),
        "alerts",
    )


HOURLY_METRIC_ROLLUP_SQL = f"""
SELECT machine_id,
       to_timestamp(floor(epoch(timestamp) / 3600) * 3600) AS hour_start,
       count(*) AS readings,
       {_sql_mean('oil_temp_c', 2)} AS avg_temp,
       coalesce(CAST(max(oil_temp_c) AS DOUBLE), 0) AS max_temp,
       {_sql_mean('vibration_rms_mm_s', 4)} AS avg_vib,
       coalesce(CAST(max(vibration_rms_mm_s) AS DOUBLE), 0) AS max_vib,
       {_sql_mean('fuel_consumption_lh', 2)} AS avg_fuel,
       count(*) FILTER (WHERE alert_label IS NOT NULL AND alert_label <> 'Normal') AS alerts
FROM sensor_data
WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL
GROUP BY 1, 2
"""
