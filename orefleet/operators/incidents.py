"""Runs of alert readings, and the time machines spend online.

Both follow each machine's readings in time. A machine may hold a large share of all readings, so the
work is cut by machine and UTC day, and only what crosses midnight is put together afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orefleet.functions.columns import is_alert, scaled_to_decimal

DAY = 86_400_000_000  # microseconds
#: A machine counts as online for so many microseconds after a reading.
ONLINE = 120_000_000


def _day(micros: Column) -> Column:
    return F.floor(micros / F.lit(DAY).cast("decimal(20,0)")).cast("long")


def _placed(readings: DataFrame) -> DataFrame:
    return readings.where("machine_id IS NOT NULL AND timestamp IS NOT NULL").withColumn(
        "day", _day(F.unix_micros("timestamp"))
    )


def alert_incidents(readings: DataFrame) -> DataFrame:
    """One row per incident: an unbroken run of alert readings of one machine.

    Readings are taken by time, then id; those without a machine or a time are left out. Labels may
    change within an incident, and any other reading ends it. ``ended_at`` is the time of the
    machine's next reading, null if there is none.
    """
    placed = _placed(readings.select("id", "machine_id", "timestamp", "alert_label")).withColumn(
        "alert", is_alert()
    )
    in_day = Window.partitionBy("machine_id", "day").orderBy("timestamp", "id")
    runs = (
        placed.withColumn("before", F.lag("alert").over(in_day))
        .withColumn("next_at", F.lead("timestamp").over(in_day))
        .withColumn("run", F.count_if(~F.col("alert")).over(in_day))
        .where("alert")
        .groupBy("machine_id", "day", "run")
        .agg(
            F.min(F.struct("timestamp", "id")).alias("first"),
            F.max(F.struct("timestamp", "id", "next_at")).alias("last"),
            F.count("*").alias("alerts"),
            F.collect_set("alert_label").alias("labels"),
            F.bool_or(F.col("before").isNull()).alias("opens_day"),
        )
    )
    # One row per machine and day with readings.
    by_day = Window.partitionBy("machine_id").orderBy("day")
    days = (
        placed.groupBy("machine_id", "day")
        .agg(
            F.min(F.struct("timestamp", "id", "alert")).alias("first"),
            F.max(F.struct("timestamp", "id", "alert")).alias("last"),
        )
        .select(
            "machine_id",
            "day",
            F.lag("last.alert", 1, False).over(by_day).alias("alert_before"),
            F.lead("first.alert", 1, False).over(by_day).alias("alert_after"),
            F.lead("first.timestamp").over(by_day).alias("next_day_at"),
        )
    )
    closes_day = F.col("last.next_at").isNull()
    runs = runs.join(days, ["machine_id", "day"]).select(
        "machine_id",
        "day",
        F.col("first.id").alias("first_id"),
        F.col("first.timestamp").alias("started_at"),
        F.col("last.timestamp").alias("last_alert_at"),
        F.coalesce("last.next_at", "next_day_at").alias("ended_at"),
        "alerts",
        "labels",
        (F.col("opens_day") & F.col("alert_before")).alias("continued"),
        (closes_day & F.col("alert_after")).alias("goes_on"),
    )
    # At most two runs of a machine and day reach over midnight.
    parts = runs.where("continued OR goes_on").withColumn(
        "incident", F.count_if(~F.col("continued")).over(by_day.orderBy("started_at", "first_id"))
    )
    joined = parts.groupBy("machine_id", "incident").agg(
        F.min_by("first_id", "day").alias("first_id"),
        F.min("started_at").alias("started_at"),
        F.max("last_alert_at").alias("last_alert_at"),
        F.max(F.struct("day", "ended_at"))["ended_at"].alias("ended_at"),
        F.sum("alerts").alias("alerts"),
        F.array_distinct(F.flatten(F.collect_list("labels"))).alias("labels"),
    )
    whole = runs.where("NOT continued AND NOT goes_on")
    return whole.select(joined.drop("incident").columns).unionByName(
        joined.drop("incident")
    ).withColumn("labels", F.sort_array("labels"))


ALERT_INCIDENTS_SQL = """
WITH r AS (
  SELECT machine_id, id, timestamp, alert_label,
         row_number() OVER w AS n, lead(timestamp) OVER w AS next_at
  FROM sensor_data WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL
  WINDOW w AS (PARTITION BY machine_id ORDER BY timestamp, id)
),
a AS (
  SELECT *, n - row_number() OVER (PARTITION BY machine_id ORDER BY n) AS run
  FROM r WHERE alert_label <> 'Normal'
)
SELECT machine_id, first(id ORDER BY n) AS first_id, min(timestamp) AS started_at,
       max(timestamp) AS last_alert_at, last(next_at ORDER BY n) AS ended_at,
       count(*) AS alerts, list_sort(list(DISTINCT alert_label)) AS labels
FROM a GROUP BY machine_id, run
"""


def machine_uptime(readings: DataFrame) -> DataFrame:
    """Time online per machine and UTC day, and the online periods that begin on that day.

    A reading shows its machine online for two minutes. Spans that overlap or touch form one period;
    time covered by several readings counts once. Days without online time have no row.
    """
    spans = _placed(readings.select("machine_id", "timestamp")).select(
        "machine_id", F.unix_micros("timestamp").alias("at"), "day"
    )
    # A span that reaches midnight also takes part in the next day.
    spans = spans.withColumn(
        "day", F.explode(F.sequence("day", _day(F.col("at") + ONLINE)))
    )
    in_day = Window.partitionBy("machine_id", "day").orderBy("at")
    start, end = F.col("day") * DAY, (F.col("day") + 1) * DAY
    until = F.least(F.col("at") + ONLINE, F.lead("at").over(in_day), end)
    begins = (F.col("at") >= start) & (F.coalesce(F.col("at") - F.lag("at").over(in_day), F.lit(DAY)) > ONLINE)
    return (
        spans.withColumn("online", F.greatest(until - F.greatest("at", start), F.lit(0)))
        .withColumn("begins", begins)
        .groupBy("machine_id", "day")
        .agg(F.sum("online").alias("online"), F.count_if("begins").alias("periods"))
        .where("online > 0")
        .select(
            "machine_id",
            F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).alias("day"),
            scaled_to_decimal(F.col("online"), 11, 6).alias("online_seconds"),
            "periods",
        )
    )


MACHINE_UPTIME_SQL = f"""
WITH r AS (
  SELECT DISTINCT machine_id, epoch_us(timestamp) AS t FROM sensor_data
  WHERE machine_id IS NOT NULL AND timestamp IS NOT NULL
),
s AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY machine_id ORDER BY t) <= {ONLINE}
                 THEN 0 ELSE 1 END AS begins
  FROM r
),
k AS (SELECT *, sum(begins) OVER (PARTITION BY machine_id ORDER BY t) AS period FROM s),
p AS (SELECT machine_id, min(t) AS a, max(t) + {ONLINE} AS b FROM k GROUP BY machine_id, period),
d AS (SELECT *, unnest(range(a // {DAY}, (b - 1) // {DAY} + 1)) AS d FROM p)
SELECT machine_id, DATE '1970-01-01' + CAST(d AS INTEGER) AS day,
       CAST(sum(least(b, (d + 1) * {DAY}) - greatest(a, d * {DAY})) / 1e6 AS DECIMAL(11,6))
         AS online_seconds,
       count(*) FILTER (WHERE a // {DAY} = d) AS periods
FROM d GROUP BY machine_id, d
"""
