"""Batch statistics: alert counts per machine and label, and mean temperature and vibration per
machine model (a model is a machine type and brand pair)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orefleet.functions.columns import exact_mean, is_alert, scaled_to_decimal
from orefleet.functions.joins import lookup
from orefleet.schemas import METRIC_NAMES, NORMAL_LABEL


def anomaly_counts(readings: DataFrame) -> DataFrame:
    """Alert readings per (machine_id, alert_label) as ``nombre_alertes``.

    Labels are grouped as stored, so case, spacing and Unicode form make distinct groups; a null
    machine_id is its own group; null labels are not alerts.
    """
    return (
        readings.filter(is_alert())
        .groupBy("machine_id", "alert_label")
        .agg(F.count(F.lit(1)).alias("nombre_alertes"))
    )


ANOMALY_COUNTS_SQL = """
SELECT machine_id, alert_label, count(*) AS nombre_alertes
FROM sensor_data
WHERE alert_label IS NOT NULL AND alert_label <> 'Normal'
GROUP BY machine_id, alert_label
"""


def top_anomalies(counts: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest groups of :func:`anomaly_counts`, ties broken by machine then label."""
    order = [
        F.col("nombre_alertes").desc(),
        F.col("machine_id").asc_nulls_last(),
        F.col("alert_label").asc_nulls_last(),
    ]
    top = counts.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "machine_id",
        "alert_label",
        "nombre_alertes",
    )


TOP_ANOMALIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY nombre_alertes DESC, machine_id ASC NULLS LAST,
                               alert_label ASC NULLS LAST) AS INTEGER) AS rank,
       machine_id, alert_label, nombre_alertes
FROM ({ANOMALY_COUNTS_SQL}) c
ORDER BY rank
LIMIT 10
"""


def model_stats(readings: DataFrame, machines: DataFrame) -> DataFrame:
    """Mean oil temperature and vibration and reading count per (type_id, brand_id).

    Readings join their machine on exact machine_id; unknown and null machines drop out. Readings
    are first summed per machine (partial aggregation absorbs hot machines before any shuffle),
    then the small per-machine sums are joined to the fleet and summed per model. Means are exact,
    rounded half away from zero to 6 (temperature) and 8 (vibration) decimals.
    """
    per_machine = (
        readings.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.sum("oil_temp_c").alias("t_sum"),
            F.count("oil_temp_c").alias("t_n"),
            F.sum("vibration_rms_mm_s").alias("v_sum"),
            F.count("vibration_rms_mm_s").alias("v_n"),
            F.count(F.lit(1)).alias("rows"),
        )
    )
    fleet = machines.select("machine_id", "type_id", "brand_id")
    per_model = (
        per_machine.join(fleet, "machine_id", "inner")
        .groupBy("type_id", "brand_id")
        .agg(
            F.sum("t_sum").alias("t_sum"),
            F.sum("t_n").alias("t_n"),
            F.sum("v_sum").alias("v_sum"),
            F.sum("v_n").alias("v_n"),
            F.sum("rows").alias("total_releves"),
        )
    )
    return per_model.select(
        "type_id",
        "brand_id",
        scaled_to_decimal(exact_mean("t_sum", "t_n", 2, 6), 14, 6).alias("temp_moyenne"),
        scaled_to_decimal(exact_mean("v_sum", "v_n", 4, 8), 14, 8).alias("vibration_moyenne"),
        F.col("total_releves").cast("long").alias("total_releves"),
    )


def _sql_exact(metric: str, scale: int, digits: int, precision: int) -> str:
    u = f"CAST(sum(s.{metric}) * {10**scale} AS HUGEINT) * {10 ** (digits - scale)}"
    n = f"count(s.{metric})"
    return (
        f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({u}) * ((2 * abs({u}) + {n}) // (2 * {n}))"
        f" AS DECIMAL(38,0)) / {10**digits} AS DECIMAL({precision},{digits})) END"
    )


MODEL_STATS_SQL = f"""
SELECT m.type_id, m.brand_id,
       {_sql_exact('oil_temp_c', 2, 6, 14)} AS temp_moyenne,
       {_sql_exact('vibration_rms_mm_s', 4, 8, 14)} AS vibration_moyenne,
       count(*) AS total_releves
FROM sensor_data s JOIN machines m ON s.machine_id = m.machine_id
GROUP BY m.type_id, m.brand_id
"""


def model_report(
    stats: DataFrame, types: DataFrame, brands: DataFrame
) -> DataFrame:
    """Named model statistics, hottest first.

    Models whose type is unknown drop out; an unknown or null brand shows as ''. Means are rounded
    half to even to 2 decimals after ordering on the unrounded mean.
    """
    named = lookup(
        stats, types.select("type_id", F.col("name").alias("type")), "type_id", "inner"
    )
    named = lookup(
        named, brands.select("brand_id", F.col("name").alias("brand_name")), "brand_id", "left"
    )
    order = Window.orderBy(
        F.col("temp_moyenne").desc_nulls_last(),
        F.col("type").asc_nulls_last(),
        F.col("brand").asc_nulls_last(),
    )
    return named.select(
        "type",
        F.coalesce("brand_name", F.lit("")).alias("brand"),
        "temp_moyenne",
        F.bround("temp_moyenne", 2).cast("decimal(10,2)").alias("temp"),
        F.bround("vibration_moyenne", 2).cast("decimal(10,2)").alias("vib"),
        F.col("total_releves").alias("total"),
    ).select(
        F.row_number().over(order).cast("int").alias("position"),
        "type",
        "brand",
        "temp",
        "vib",
        "total",
    )


MODEL_REPORT_SQL = f"""
WITH st AS ({MODEL_STATS_SQL}),
named AS (
  SELECT t.name AS type, coalesce(b.name, '') AS brand, st.temp_moyenne,
         CAST(round_even(st.temp_moyenne, 2) AS DECIMAL(10,2)) AS temp,
         CAST(round_even(st.vibration_moyenne, 2) AS DECIMAL(10,2)) AS vib,
         st.total_releves AS total
  FROM st JOIN machine_types t ON st.type_id = t.type_id
  LEFT JOIN brands b ON st.brand_id = b.brand_id
)
SELECT CAST(row_number() OVER (ORDER BY temp_moyenne DESC NULLS LAST, type ASC NULLS LAST,
                               brand ASC NULLS LAST) AS INTEGER) AS position,
       type, brand, temp, vib, total
FROM named
"""


def zone_alert_rates(readings: DataFrame, machines: DataFrame, zones: DataFrame) -> DataFrame:
    """Per zone of the fleet: machines that reported, readings, alert readings, the alert share
    and the exact mean oil temperature (2 decimals, half away from zero).

    Readings join their machine on exact machine_id; unknown machines drop out, and machines
    without a zone form a group with a null zone. Readings are summed per machine before the
    join, so busy machines are collapsed before any shuffle.
    """
    per_machine = (
        readings.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(is_alert()).alias("a"),
            F.sum("oil_temp_c").alias("t_sum"),
            F.count("oil_temp_c").alias("t_n"),
        )
    )
    placed = per_machine.join(machines.select("machine_id", "localisation_id"), "machine_id")
    named = lookup(
        placed,
        zones.select("localisation_id", F.col("name").alias("zone_name"), F.col("type").alias("zone_type")),
        "localisation_id",
        "left",
    )
    per_zone = named.groupBy("localisation_id", "zone_name", "zone_type").agg(
        F.count(F.lit(1)).alias("machines"),
        F.sum("n").alias("readings"),
        F.sum("a").alias("alerts"),
        F.sum("t_sum").alias("t_sum"),
        F.sum("t_n").alias("t_n"),
    )
    return per_zone.select(
        "localisation_id",
        "zone_name",
        "zone_type",
        "machines",
        F.col("readings").cast("long").alias("readings"),
        F.col("alerts").cast("long").alias("alerts"),
        (F.col("alerts") / F.col("readings")).cast("double").alias("alert_share"),
        scaled_to_decimal(exact_mean("t_sum", "t_n", 2, 2), 10, 2).alias("mean_oil_temp"),
    )


ZONE_ALERT_RATES_SQL = """
WITH per_machine AS (
  SELECT machine_id, count(*) AS n,
         count(*) FILTER (WHERE alert_label IS NOT NULL AND alert_label <> 'Normal') AS a,
         sum(oil_temp_c) AS t_sum, count(oil_temp_c) AS t_n
  FROM sensor_data WHERE machine_id IS NOT NULL GROUP BY machine_id
),
per_zone AS (
  SELECT m.localisation_id, z.name AS zone_name, z.type AS zone_type, count(*) AS machines,
         sum(p.n) AS readings, sum(p.a) AS alerts, sum(p.t_sum) AS t_sum, sum(p.t_n) AS t_n
  FROM per_machine p JOIN machines m ON m.machine_id = p.machine_id
  LEFT JOIN localisations z ON z.localisation_id = m.localisation_id
  GROUP BY 1, 2, 3
)
SELECT localisation_id, zone_name, zone_type, machines,
       CAST(readings AS BIGINT) AS readings, CAST(alerts AS BIGINT) AS alerts,
       CAST(alerts AS DOUBLE) / readings AS alert_share,
       CASE WHEN t_n > 0 THEN CAST(CAST(sign(CAST(t_sum * 100 AS HUGEINT))
            * ((2 * abs(CAST(t_sum * 100 AS HUGEINT)) + t_n) // (2 * t_n)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(10,2)) END AS mean_oil_temp
FROM per_zone
"""


def fault_correlations(readings: DataFrame) -> DataFrame:
    """Per fault label and metric: readings and means of the fault and of normal readings, and the
    Pearson correlation of the metric with the fault.

    Null metrics are left out. The correlation follows from the count, mean and variance of each
    label, so readings are aggregated once, where they lie.
    """
    parts = ("n", "total", "variance", "low", "high")
    by_label = readings.where("alert_label IS NOT NULL").groupBy("alert_label").agg(
        *[
            F.struct(
                *[
                    f(m).alias(p)
                    for f, p in zip((F.count, F.sum, F.var_pop, F.min, F.max), parts)
                ]
            ).alias(m)
            for m in METRIC_NAMES
        ]
    )
    each = [
        F.struct(
            F.lit(m).alias("metric"),
            F.col(m)["n"].alias("n"),
            (F.col(m)["total"].cast("double") / F.nullif(F.col(m)["n"], F.lit(0))).alias("mean"),
            *[F.col(m)[p].cast("double").alias(p) for p in parts[2:]],
        )
        for m in METRIC_NAMES
    ]
    stats = by_label.select("alert_label", F.inline(F.array(*each)))
    normal = stats.where(F.col("alert_label") == NORMAL_LABEL).drop("alert_label").alias("o")
    both = stats.where(is_alert()).alias("f").join(normal, "metric", "left")
    a, b = F.col("f.n"), F.coalesce("o.n", F.lit(0))
    apart = F.col("f.mean") - F.col("o.mean")
    between = a * b / (a + b)
    spread = a * F.col("f.variance") + b * F.col("o.variance") + between * apart * apart
    varies = F.least("f.low", "o.low") < F.greatest("f.high", "o.high")
    return both.select(
        "alert_label",
        "metric",
        a.alias("fault_readings"),
        b.alias("normal_readings"),
        F.col("f.mean").alias("fault_mean"),
        F.col("o.mean").alias("normal_mean"),
        F.when((a > 0) & (b > 0) & varies, F.round(apart * F.sqrt(between / spread), 6)).alias(
            "correlation"
        ),
    )


def _sql_correlation(m: str) -> str:
    x, fault = f"CAST(s.{m} AS DOUBLE)", "s.alert_label <> 'Normal'"
    return f"""
SELECT f.alert_label, '{m}' AS metric,
       count({x}) FILTER (WHERE {fault}) AS fault_readings,
       count({x}) FILTER (WHERE NOT {fault}) AS normal_readings,
       avg({x}) FILTER (WHERE {fault}) AS fault_mean,
       avg({x}) FILTER (WHERE NOT {fault}) AS normal_mean,
       CASE WHEN min({x}) < max({x}) AND count({x}) FILTER (WHERE {fault}) > 0
                 AND count({x}) FILTER (WHERE NOT {fault}) > 0
            THEN round(corr({x}, CAST({fault} AS INTEGER)), 6) END AS correlation
FROM (SELECT DISTINCT alert_label FROM sensor_data WHERE alert_label <> 'Normal') f
JOIN sensor_data s ON s.alert_label IN (f.alert_label, 'Normal')
GROUP BY f.alert_label"""


FAULT_CORRELATIONS_SQL = " UNION ALL ".join(map(_sql_correlation, METRIC_NAMES))
