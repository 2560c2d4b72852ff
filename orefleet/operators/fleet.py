"""Fleet registry listings: pick lists, the paged machine list, threshold catalog, roster and
maintenance history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orefleet.functions.columns import utc_date
from orefleet.functions.joins import lookup


def list_lookup(table: DataFrame, id_col: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One pick list: (id, name, extra columns, position) numbered in name order by code point,
    nulls last, ties by smaller id. Lookup tables are registry dimensions, so the single ordered
    numbering is cheap."""
    order = Window.orderBy(F.col("name").asc_nulls_last(), F.col(id_col).asc())
    return table.select(
        F.col(id_col).alias("id"),
        "name",
        *extra,
        F.row_number().over(order).cast("int").alias("position"),
    )


def lookup_lists(brands: DataFrame, types: DataFrame, zones: DataFrame) -> DataFrame:
    """Brands, machine types and zones as (id, name), each list numbered in name order.

    Names order by code point as stored, nulls last, ties by smaller id; zones add their type.
    """
    none = F.lit(None).cast("string").alias("zone_type")
    parts = [
        list_lookup(brands, "brand_id").select(F.lit("brands").alias("list_name"), "*", none),
        list_lookup(types, "type_id").select(F.lit("machine_types").alias("list_name"), "*", none),
        list_lookup(zones.withColumnRenamed("type", "zone_type"), "localisation_id", ("zone_type",))
        .select(F.lit("localisations").alias("list_name"), "*"),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("list_name", "id", "name", "zone_type", "position")


LOOKUP_LISTS_SQL = """
WITH lists AS (
  SELECT 'brands' AS list_name, brand_id AS id, name, CAST(NULL AS VARCHAR) AS zone_type
  FROM brands
  UNION ALL
  SELECT 'machine_types', type_id, name, CAST(NULL AS VARCHAR) FROM machine_types
  UNION ALL
  SELECT 'localisations', localisation_id, name, type FROM localisations
)
SELECT list_name, id, name, zone_type,
       CAST(row_number() OVER (PARTITION BY list_name ORDER BY name ASC NULLS LAST, id)
            AS INTEGER) AS position
FROM lists
"""


def machine_page(
    machines: DataFrame,
    types: DataFrame,
    brands: DataFrame,
    zones: DataFrame,
    page: int = 1,
    per_page: int = 10,
) -> DataFrame:
    """One page of the fleet ordered by machine_id, with type, brand and zone names.

    The page is cut with an ordered offset and limit, so each task keeps at most
    ``page * per_page`` rows instead of sorting the whole fleet into one partition; the name
    lookups then join only the rows of the page.
    """
    start = (page - 1) * per_page
    cut = machines.orderBy("machine_id").offset(start).limit(per_page)
    numbered = cut.withColumn(
        "position",
        (F.row_number().over(Window.orderBy("machine_id")) + F.lit(start)).cast("long"),
    )
    named = lookup(
        numbered, types.select("type_id", F.col("name").alias("type_name")), "type_id"
    )
    named = lookup(
        named, brands.select("brand_id", F.col("name").alias("brand_name")), "brand_id"
    )
    named = lookup(
        named,
        zones.select("localisation_id", F.col("name").alias("zone_name")),
        "localisation_id",
    )
    return named.select(
        "position",
        "machine_id",
        "type_name",
        "brand_name",
        "zone_name",
        "niveau_elevation_machine",
        "date_achat",
        "status",
    )


MACHINE_PAGE_SQL = """
SELECT p.position, p.machine_id, t.name AS type_name, b.name AS brand_name, z.name AS zone_name,
       p.niveau_elevation_machine, p.date_achat, p.status
FROM (SELECT *, row_number() OVER (ORDER BY machine_id) AS position FROM machines) p
LEFT JOIN machine_types t ON t.type_id = p.type_id
LEFT JOIN brands b ON b.brand_id = p.brand_id
LEFT JOIN localisations z ON z.localisation_id = p.localisation_id
WHERE p.position BETWEEN 11 AND 20
"""


def page_info(machines: DataFrame, per_page: int = 10) -> DataFrame:
    """Machine count and the number of pages of ``per_page`` it fills, rounded up."""
    n = F.count(F.lit(1))
    return machines.agg(n.alias("total_machines")).select(
        "total_machines",
        F.lit(per_page).cast("int").alias("per_page"),
        ((F.col("total_machines") + F.lit(per_page - 1)) / F.lit(per_page))
        .cast("long")
        .alias("total_pages"),
    )


PAGE_INFO_SQL = """
SELECT count(*) AS total_machines, CAST(10 AS INTEGER) AS per_page,
       CAST((count(*) + 9) // 10 AS BIGINT) AS total_pages
FROM machines
"""

# Threshold groups of the configuration catalog: (group, [(field, threshold column), ...]).
CATALOG_GROUPS: list[tuple[str, list[tuple[str, str]]]] = [
    ("perf", [("fuel", "fuel_consumption_max_lh"), ("amp", "amperage_max_a"),
              ("idle", "idle_time_max_pct")]),
    ("mech", [("temp", "temp_threshold_max"), ("vib_v", "vibration_threshold_mm_s"),
              ("vib_a", "vibration_acceleration_g_max"), ("cycle", "cycle_time_nominal_s")]),
    ("fluid", [("visc_min", "oil_viscosity_min_cst"), ("visc_max", "oil_viscosity_max_cst"),
               ("si", "silicon_ppm_max"), ("water", "water_ppm_max"), ("tbn", "tbn_min")]),
    ("thermal", [("oil_p", "oil_pressure_min_bar"), ("sys_p", "pressure_nominal_bar"),
                 ("exhaust", "exhaust_temp_max_c"), ("turbo", "turbo_pressure_max_bar"),
                 ("filter", "filter_diff_pressure_max_bar")]),
]


def _group(fields: list[tuple[str, str]]) -> Column:
    return F.struct(
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(f) for f, c in fields]
    )


def config_catalog(configs: DataFrame, types: DataFrame, brands: DataFrame) -> DataFrame:
    """Threshold configurations with type and brand names, thresholds grouped in four sets.

    Configurations whose type or brand is unknown are left out; nulls show as 0.
    """
    named = lookup(
        configs, types.select("type_id", F.col("name").alias("type_name")), "type_id", "inner"
    )
    named = lookup(
        named, brands.select("brand_id", F.col("name").alias("brand_name")), "brand_id", "inner"
    )
    order = Window.orderBy("type_name", "brand_name", "config_id")
    return named.select(
        F.row_number().over(order).cast("int").alias("position"),
        "config_id",
        "type_name",
        "brand_name",
        *[_group(fields).alias(g) for g, fields in CATALOG_GROUPS],
    )


def _sql_group(fields: list[tuple[str, str]]) -> str:
    inner = ", ".join(f"'{f}': coalesce(CAST(c.{col} AS DOUBLE), 0)" for f, col in fields)
    return "{" + inner + "}"


CONFIG_CATALOG_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY t.name, b.name, c.config_id) AS INTEGER) AS position,
       c.config_id, t.name AS type_name, b.name AS brand_name,
       {", ".join(f"{_sql_group(fields)} AS {g}" for g, fields in CATALOG_GROUPS)}
FROM machine_configurations c
JOIN machine_types t ON t.type_id = c.type_id
JOIN brands b ON b.brand_id = c.brand_id
"""


def machine_roster(machines: DataFrame, types: DataFrame) -> DataFrame:
    """Every machine whose type exists, with its type name."""
    return lookup(
        machines.select("machine_id", "type_id"),
        types.select("type_id", F.col("name").alias("type_name")),
        "type_id",
        "inner",
    ).select("machine_id", "type_name")


MACHINE_ROSTER_SQL = """
SELECT m.machine_id, t.name AS type_name
FROM machines m JOIN machine_types t ON t.type_id = m.type_id
"""


def recent_maintenance(log: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` newest interventions by date, then larger log_id; a null cost shows as 0."""
    order = [F.col("date_intervention").desc_nulls_last(), F.col("log_id").desc()]
    top = log.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "log_id",
        "machine_id",
        "date_intervention",
        "technicien",
        F.coalesce("cout_pieces", F.lit(0).cast("decimal(10,2)")).alias("cout_pieces"),
        "observations",
    )


RECENT_MAINTENANCE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date_intervention DESC NULLS LAST, log_id DESC)
            AS INTEGER) AS position,
       log_id, machine_id, date_intervention, technicien,
       coalesce(cout_pieces, CAST(0 AS DECIMAL(10,2))) AS cout_pieces, observations
FROM maintenance_log
ORDER BY position
LIMIT 20
"""


def maintenance_summary(
    machines: DataFrame, log: DataFrame, readings: DataFrame
) -> DataFrame:
    """Per registered machine: interventions, total part cost (null costs count as 0), date of
    the last intervention, and alert readings since the start of that day (all alert readings
    when the machine was never serviced).

    Alert readings are first counted per (machine, reading date), which collapses busy machines
    before any shuffle; only those daily counts meet the per-machine service dates.
    """
    service = (
        log.filter(F.col("machine_id").isNotNull())
        .groupBy("machine_id")
        .agg(
            F.count(F.lit(1)).alias("interventions"),
            F.sum(F.coalesce("cout_pieces", F.lit(0).cast("decimal(10,2)"))).alias("total_cost"),
            F.max("date_intervention").alias("last_intervention"),
        )
    )
    daily_alerts = (
        readings.filter(
            (F.col("alert_label").isNotNull())
            & (F.col("alert_label") != F.lit("Normal"))
            & F.col("machine_id").isNotNull()
        )
        .groupBy("machine_id", utc_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fleet = machines.select("machine_id").join(service, "machine_id", "left")
    since = (
        daily_alerts.join(fleet.select("machine_id", "last_intervention"), "machine_id", "inner")
        .filter(F.col("last_intervention").isNull() | (F.col("day") >= F.col("last_intervention")))
        .groupBy("machine_id")
        .agg(F.sum("n").alias("alerts_since"))
    )
    return fleet.join(since, "machine_id", "left").select(
        "machine_id",
        F.coalesce("interventions", F.lit(0)).cast("long").alias("interventions"),
        F.coalesce("total_cost", F.lit(0).cast("decimal(20,2)")).cast("decimal(20,2)").alias(
            "total_cost"
        ),
        "last_intervention",
        F.coalesce("alerts_since", F.lit(0)).cast("long").alias("alerts_since"),
    )


MAINTENANCE_SUMMARY_SQL = """
WITH service AS (
  SELECT machine_id, count(*) AS interventions,
         sum(coalesce(cout_pieces, 0)) AS total_cost, max(date_intervention) AS last_intervention
  FROM maintenance_log WHERE machine_id IS NOT NULL GROUP BY machine_id
),
fleet AS (SELECT m.machine_id, s.interventions, s.total_cost, s.last_intervention
          FROM machines m LEFT JOIN service s ON s.machine_id = m.machine_id),
since AS (
  SELECT f.machine_id, count(*) AS alerts_since
  FROM sensor_data r JOIN fleet f ON f.machine_id = r.machine_id
  WHERE r.alert_label IS NOT NULL AND r.alert_label <> 'Normal'
    AND (f.last_intervention IS NULL OR CAST(timezone('UTC', r.timestamp) AS DATE) >= f.last_intervention)
  GROUP BY f.machine_id
)
SELECT f.machine_id, CAST(coalesce(f.interventions, 0) AS BIGINT) AS interventions,
       CAST(coalesce(f.total_cost, 0) AS DECIMAL(20,2)) AS total_cost, f.last_intervention,
       CAST(coalesce(s.alerts_since, 0) AS BIGINT) AS alerts_since
FROM fleet f LEFT JOIN since s ON s.machine_id = f.machine_id
"""


def alert_repair_delay(readings: DataFrame, log: DataFrame) -> DataFrame:
    """Per machine and UTC day with alert readings: the alert count, the first maintenance
    intervention on or after that day, and the days between (null when none followed).

    An as-of join without pairs: alert readings are first counted per (machine, day), so each
    machine contributes at most one row per day however busy it is; those rows and the distinct
    intervention dates are unioned and ordered per machine, and each alert day takes the nearest
    following intervention date with a forward-looking window.
    """
    days = (
        readings.filter(
            F.col("alert_label").isNotNull()
            & (F.col("alert_label") != F.lit("Normal"))
            & F.col("machine_id").isNotNull()
            & F.col("timestamp").isNotNull()
        )
        .groupBy("machine_id", utc_date("timestamp").alias("day"))
        .agg(F.count(F.lit(1)).alias("alerts"))
        .select("machine_id", "day", "alerts", F.lit(None).cast("date").alias("serviced"))
    )
    services = (
        log.filter(F.col("machine_id").isNotNull() & F.col("date_intervention").isNotNull())
        .select("machine_id", F.col("date_intervention").alias("day"))
        .distinct()
        .select(
            "machine_id", "day", F.lit(None).cast("long").alias("alerts"),
            F.col("day").alias("serviced"),
        )
    )
    ahead = (
        Window.partitionBy("machine_id")
        .orderBy(F.col("day"), F.col("alerts").asc_nulls_last())
        .rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    merged = days.unionByName(services).withColumn(
        "next_intervention", F.first("serviced", ignorenulls=True).over(ahead)
    )
    return merged.filter(F.col("alerts").isNotNull()).select(
        "machine_id",
        F.col("day").alias("alert_day"),
        "alerts",
        "next_intervention",
        F.datediff("next_intervention", "day").alias("days_to_intervention"),
    )


ALERT_REPAIR_DELAY_SQL = """
WITH days AS (
  SELECT machine_id, CAST(timezone('UTC', timestamp) AS DATE) AS alert_day, count(*) AS alerts
  FROM sensor_data
  WHERE alert_label IS NOT NULL AND alert_label <> 'Normal' AND machine_id IS NOT NULL
    AND timestamp IS NOT NULL
  GROUP BY 1, 2
)
SELECT d.machine_id, d.alert_day, d.alerts,
       min(l.date_intervention) AS next_intervention,
       CAST(date_diff('day', d.alert_day, min(l.date_intervention)) AS INTEGER)
         AS days_to_intervention
FROM days d LEFT JOIN maintenance_log l
  ON l.machine_id = d.machine_id AND l.date_intervention >= d.alert_day
GROUP BY d.machine_id, d.alert_day, d.alerts
"""
