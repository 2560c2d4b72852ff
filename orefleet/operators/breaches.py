"""Threshold checks: readings compared with the limits configured for their machine's model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orefleet.functions.columns import is_alert, scaled_to_decimal
from orefleet.functions.joins import lookup
from orefleet.operators.monitoring import latest_by_machine
from orefleet.schemas import LOWER_LIMITS, METRIC_NAMES, NORMAL_LABEL, UPPER_LIMITS

# Every checked limit as (limit column, metric column, True for an upper limit).
LIMIT_PAIRS: list[tuple[str, str, bool]] = [(lim, met, True) for lim, met in UPPER_LIMITS] + [
    (lim, met, False) for lim, met in LOWER_LIMITS
]
LIMIT_COLUMNS: list[str] = sorted({lim for lim, _, _ in LIMIT_PAIRS})


def machine_limits(machines: DataFrame, configs: DataFrame, *keep: str) -> DataFrame:
    """Per machine, the limits (and ``keep`` columns) of the configuration of its (type_id, brand_id).

    Machines without a configuration, or with a null type or brand, are left out.
    """
    fleet = machines.select("machine_id", "type_id", "brand_id").filter(
        F.col("type_id").isNotNull() & F.col("brand_id").isNotNull()
    )
    limits = configs.select("type_id", "brand_id", *keep, *LIMIT_COLUMNS)
    return lookup(fleet, limits, ["type_id", "brand_id"], "inner")


def with_limits(readings: DataFrame, machines: DataFrame, configs: DataFrame) -> DataFrame:
    """Readings joined to the limits of their machine's model (inner join on exact machine_id).

    The per-machine limit table is broadcast when its bounded count proves it small; beyond the
    bound the join shuffles, and adaptive execution splits the partitions of hot machines.
    """
    return readings.join(machine_limits(machines, configs), "machine_id", "inner")


def _hit(lim: str, met: str, upper: bool) -> Column:
    hit = F.col(met) > F.col(lim) if upper else F.col(met) < F.col(lim)
    return F.coalesce(hit, F.lit(False))


def breach_slots() -> Column:
    """Array with one slot per checked limit: (limit_name, metric_name, value, limit_value) when
    the row breaches that limit, null otherwise. Comparisons are strict; a null metric or limit
    never breaches.

    Built with plain conditional expressions (no lambda), so it stays in generated code; expand
    it with :func:`F.inline` and keep the rows whose limit_name is not null.
    """
    return F.array(
        *[
            F.when(
                _hit(lim, met, upper),
                F.struct(
                    F.lit(lim).alias("limit_name"),
                    F.lit(met).alias("metric_name"),
                    F.col(met).cast("decimal(12,4)").alias("value"),
                    F.col(lim).cast("decimal(10,2)").alias("limit_value"),
                ),
            )
            for lim, met, upper in LIMIT_PAIRS
        ]
    )


def breach_count() -> Column:
    """Number of limits the row breaches, as an int (plain arithmetic over the comparisons)."""
    total = F.lit(0)
    for lim, met, upper in LIMIT_PAIRS:
        total = total + _hit(lim, met, upper).cast("int")
    return total


def _breach_rows(readings: DataFrame, machines: DataFrame, configs: DataFrame, *keep: str):
    joined = with_limits(
        readings.select("id", "machine_id", "alert_label", *METRIC_NAMES), machines, configs
    )
    return joined.select("id", "machine_id", *keep, F.inline(breach_slots())).filter(
        F.col("limit_name").isNotNull()
    )


def threshold_breaches(readings: DataFrame, machines: DataFrame, configs: DataFrame) -> DataFrame:
    """One row per reading and breached limit of its machine's configuration."""
    return _breach_rows(readings, machines, configs)


def _sql_breaches(extra: str = "") -> str:
    parts = []
    for lim, met, upper in LIMIT_PAIRS:
        op = ">" if upper else "<"
        parts.append(
            f"SELECT s.id, s.machine_id{extra}, '{lim}' AS limit_name, '{met}' AS metric_name, "
            f"CAST(s.{met} AS DECIMAL(12,4)) AS value, CAST(c.{lim} AS DECIMAL(10,2)) AS limit_value "
            f"FROM j s JOIN machine_configurations c "
            f"ON c.type_id = s.type_id AND c.brand_id = s.brand_id WHERE s.{met} {op} c.{lim}"
        )
    return (
        "WITH j AS (SELECT s.*, m.type_id, m.brand_id FROM sensor_data s "
        "JOIN machines m ON m.machine_id = s.machine_id) "
        + " UNION ALL ".join(parts)
    )


THRESHOLD_BREACHES_SQL = _sql_breaches()


def breach_counts_by_model(
    readings: DataFrame, machines: DataFrame, configs: DataFrame
) -> DataFrame:
    """Breaches per (type_id, brand_id, limit_name), with the distinct machines involved."""
    rows = _breach_rows(readings, machines, configs, "type_id", "brand_id")
    return rows.groupBy("type_id", "brand_id", "limit_name").agg(
        F.count(F.lit(1)).alias("breaches"),
        F.count_distinct("machine_id").alias("machines"),
    )


BREACH_COUNTS_BY_MODEL_SQL = f"""
WITH b AS ({_sql_breaches(", s.type_id, s.brand_id")})
SELECT type_id, brand_id, limit_name, count(*) AS breaches,
       count(DISTINCT machine_id) AS machines
FROM b GROUP BY type_id, brand_id, limit_name
"""


def label_breach_agreement(
    readings: DataFrame, machines: DataFrame, configs: DataFrame
) -> DataFrame:
    """Per stored label: readings checked against limits, and those breaching at least one.

    Only readings that join a machine and a configuration count.
    """
    joined = with_limits(
        readings.select("id", "machine_id", "alert_label", *METRIC_NAMES), machines, configs
    )
    return joined.groupBy("alert_label").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(breach_count() > 0).alias("breaching_readings"),
    )


LABEL_BREACH_AGREEMENT_SQL = f"""
WITH j AS (
  SELECT s.id, s.alert_label FROM sensor_data s
  JOIN machines m ON m.machine_id = s.machine_id
  JOIN machine_configurations c ON c.type_id = m.type_id AND c.brand_id = m.brand_id
),
b AS (SELECT DISTINCT id FROM ({_sql_breaches()}))
SELECT j.alert_label, count(*) AS readings,
       count(*) FILTER (WHERE j.id IN (SELECT id FROM b)) AS breaching_readings
FROM j GROUP BY j.alert_label
"""


def machine_health_snapshot(
    machines: DataFrame, readings: DataFrame, configs: DataFrame, log: DataFrame
) -> DataFrame:
    """Per registered machine: status, latest reading time and label, limits that reading breaches
    and the last maintenance date.

    The latest reading per machine comes from a partial aggregation (hot machines are collapsed
    before the shuffle); the limit check then runs on one row per machine.
    """
    latest = latest_by_machine(readings, "alert_label", *METRIC_NAMES)
    limits = machine_limits(machines, configs)
    checked = latest.join(limits.drop("type_id", "brand_id"), "machine_id", "left").select(
        "machine_id",
        F.col("timestamp").alias("last_reading_time"),
        F.col("alert_label").alias("last_label"),
        breach_count().cast("int").alias("breached_limits"),
    )
    serviced = (
        log.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(F.max("date_intervention").alias("last_maintenance"))
    )
    return (
        machines.select("machine_id", "status")
        .join(checked, "machine_id", "left")
        .join(serviced, "machine_id", "left")
        .select(
            "machine_id",
            "status",
            "last_reading_time",
            "last_label",
            "breached_limits",
            "last_maintenance",
        )
    )


MACHINE_HEALTH_SNAPSHOT_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT s.*, row_number() OVER (PARTITION BY machine_id
                                   ORDER BY timestamp DESC NULLS LAST, id DESC) AS rn
    FROM sensor_data s WHERE machine_id IS NOT NULL) WHERE rn = 1
),
b AS ({_sql_breaches()}),
nb AS (SELECT id, count(*) AS n FROM b GROUP BY id),
mx AS (SELECT machine_id, max(date_intervention) AS last_maintenance
       FROM maintenance_log GROUP BY machine_id)
SELECT m.machine_id, m.status, l.timestamp AS last_reading_time, l.alert_label AS last_label,
       CASE WHEN l.id IS NULL THEN NULL ELSE CAST(coalesce(nb.n, 0) AS INTEGER) END
         AS breached_limits,
       mx.last_maintenance
FROM machines m
LEFT JOIN latest l ON l.machine_id = m.machine_id
LEFT JOIN nb ON nb.id = l.id
LEFT JOIN mx ON mx.machine_id = m.machine_id
"""


def threshold_tuning(readings: DataFrame, machines: DataFrame, configs: DataFrame) -> DataFrame:
    """False alarms and caught faults of every configured limit, and the strictest limit that at most
    1% of the normal readings breach.

    Null and 0 metrics are left out: 0 marks a metric that the machine's type lacks. Readings are
    counted per hundredth of the metric before anything is ordered. Lower limits are handled as
    upper limits of the negated metric.
    """
    slots = []
    for lim, met, upper in LIMIT_PAIRS:
        sign = 1 if upper else -1
        slots.append(
            F.when(
                F.col(lim).isNotNull() & (F.col(met) != 0),
                F.struct(
                    F.lit(lim).alias("limit_name"),
                    F.lit(sign).alias("sign"),
                    (F.col(lim) * (100 * sign)).cast("long").alias("limit"),
                    F.ceil(F.col(met) * (100 * sign)).cast("long").alias("value"),
                ),
            )
        )
    group = ["config_id", "limit_name", "sign", "limit"]
    counts = (
        readings.where("alert_label IS NOT NULL")
        .select("machine_id", "alert_label", *METRIC_NAMES)
        .join(machine_limits(machines, configs, "config_id"), "machine_id")
        .select("config_id", is_alert().alias("alert"), F.inline(F.array(*slots)))
        .where("limit_name IS NOT NULL")
        .groupBy(*group, "value")
        .agg(F.count_if(~F.col("alert")).alias("normal"), F.count_if("alert").alias("alerts"))
    )
    whole = Window.partitionBy(*group)
    above = whole.orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    breaching = F.col("value") > F.col("limit")
    fits = F.coalesce(F.sum("normal").over(above), F.lit(0)) * 100 <= F.sum("normal").over(whole)
    return (
        counts.withColumn("caught_above", F.coalesce(F.sum("alerts").over(above), F.lit(0)))
        .withColumn("fits", fits)
        .groupBy(*group)
        .agg(
            F.sum("normal").alias("normal_readings"),
            F.sum(F.when(breaching, F.col("normal")).otherwise(0)).alias("false_alarms"),
            F.sum(F.when(breaching, F.col("alerts")).otherwise(0)).alias("caught"),
            F.min(F.when(F.col("fits"), F.struct("value", "caught_above"))).alias("proposed"),
        )
        .where("normal_readings > 0")
        .select(
            "config_id",
            "limit_name",
            scaled_to_decimal(F.col("limit") * F.col("sign"), 10, 2).alias("limit_value"),
            "normal_readings",
            "false_alarms",
            "caught",
            scaled_to_decimal(F.col("proposed.value") * F.col("sign"), 10, 2).alias("proposed_value"),
            F.col("proposed.caught_above").alias("proposed_caught"),
        )
    )


def _sql_tuning(lim: str, met: str, upper: bool) -> str:
    op, order, up = (">", "DESC", "ceil") if upper else ("<", "ASC", "floor")
    return f"""
SELECT x.config_id, '{lim}' AS limit_name, x.lim AS limit_value,
       count(*) FILTER (WHERE normal) AS normal_readings,
       count(*) FILTER (WHERE normal AND v {op} x.lim) AS false_alarms,
       count(*) FILTER (WHERE NOT normal AND v {op} x.lim) AS caught,
       any_value(p.proposed) AS proposed_value,
       count(*) FILTER (WHERE NOT normal AND v {op} p.proposed) AS proposed_caught
FROM (SELECT config_id, {lim} AS lim, {met} AS v, normal FROM j WHERE {lim} IS NOT NULL AND {met} <> 0) x
JOIN (SELECT config_id, CAST({up}(v * 100) / 100 AS DECIMAL(12,2)) AS proposed FROM (
        SELECT config_id, {met} AS v, count(*) OVER (PARTITION BY config_id) AS n,
               row_number() OVER (PARTITION BY config_id ORDER BY {met} {order}) AS k
        FROM j WHERE normal AND {lim} IS NOT NULL AND {met} <> 0) WHERE k = n // 100 + 1) p
ON p.config_id = x.config_id GROUP BY x.config_id, x.lim"""


THRESHOLD_TUNING_SQL = (
    f"""
WITH j AS (
  SELECT s.*, c.*, s.alert_label = '{NORMAL_LABEL}' AS normal FROM sensor_data s
  JOIN machines m ON m.machine_id = s.machine_id
  JOIN machine_configurations c ON c.type_id = m.type_id AND c.brand_id = m.brand_id
  WHERE s.alert_label IS NOT NULL
)"""
    + " UNION ALL ".join(_sql_tuning(*pair) for pair in LIMIT_PAIRS)
)
