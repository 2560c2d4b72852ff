"""Fleet registry changes as batch merges: each takes the current table and a batch of requests
and returns the new table (plus the rejected requests where requests are validated).

Merges never update in place; a job writes the returned frames as a new version of the store
(:mod:`orefleet.sources.store`). New integer ids continue after the greatest existing id without
gaps; they are assigned only to batches bounded by registry dimensions (brands, zones, model
pairs), where a single ordered numbering is cheap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orefleet import schemas
from orefleet.functions.joins import lookup

ACTIVE = "Actif"


def _next_ids(df: DataFrame, start: Column, order: list, name: str) -> DataFrame:
    """Number the rows of a bounded batch ``start + 1, start + 2, ...`` in ``order``."""
    return df.withColumn(name, (start + F.row_number().over(Window.orderBy(*order))).cast("int"))


def _max_id(table: DataFrame, col: str) -> Column:
    return F.coalesce(table.agg(F.max(col)).scalar(), F.lit(0))


def _first_reason(checks: list[tuple[str, Column]]) -> Column:
    reason = None
    for name, broken in checks:
        cond = F.coalesce(broken, F.lit(False))
        reason = F.when(cond, F.lit(name)) if reason is None else reason.when(cond, F.lit(name))
    return reason


# Generic merges ------------------------------------------------------------------------------


def insert_missing(
    table: DataFrame, new: DataFrame, keys: list[str], order: list[str] | None = None
) -> DataFrame:
    """Insert-if-absent on ``keys``: existing rows win, then the first new row per key in
    ``order`` (columns ascending, nulls first). Like a unique constraint, rows with a null key never conflict
    and are all inserted. Returns the whole table; merging the same rows again changes nothing.
    """
    has_null = None
    for k in keys:
        c = F.col(k).isNull()
        has_null = c if has_null is None else has_null | c
    keyed = new.filter(~has_null).join(table.select(*keys).distinct(), keys, "left_anti")
    if order:
        row = F.min_by(F.struct(*table.columns), F.struct(*order))
        keyed = keyed.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(row.alias("_row"))
        keyed = keyed.select("_row.*")
    else:
        keyed = keyed.dropDuplicates(keys)
    return table.unionByName(keyed.select(*table.columns)).unionByName(
        new.filter(has_null).select(*table.columns)
    )


def get_or_create(
    table: DataFrame, names: DataFrame, key: str, id_col: str
) -> tuple[DataFrame, DataFrame]:
    """Resolve each distinct non-null value of ``names[key]`` to its ``id_col`` in ``table``,
    inserting absent values with new ids after the greatest existing one (in ascending code-point
    order of the value); their other columns are null and existing rows keep their attributes.

    Returns (resolved rows as (key, id_col, created), table with the inserted rows).
    """
    wanted = names.select(key).filter(F.col(key).isNotNull()).distinct()
    found = wanted.join(table.select(key, id_col), key, "left")
    added = _next_ids(
        found.filter(F.col(id_col).isNull()).select(key), _max_id(table, id_col), [key], id_col
    )
    resolved = found.filter(F.col(id_col).isNotNull()).select(
        key, id_col, F.lit(False).alias("created")
    ).unionByName(added.select(key, id_col, F.lit(True).alias("created")))
    fields = {f.name: f.dataType for f in table.schema.fields}
    new_rows = added.select(
        *[
            F.col(c).cast(fields[c]) if c in (key, id_col) else F.lit(None).cast(fields[c]).alias(c)
            for c in table.columns
        ]
    )
    return resolved, table.unionByName(new_rows)


# Brands --------------------------------------------------------------------------------------


def add_brands(brands: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate brand requests and add the accepted ones with new ids.

    A request is rejected when its name is null or empty (spaces are a name), over 100
    characters, or already used by an existing or an earlier accepted brand (exact comparison), or
    when country exceeds 50 or support_contact 100 characters. Accepted brands are numbered after
    the greatest brand_id in request_id order. Returns (brands table, rejected requests with
    request_id and reason).
    """
    existing = brands.select("name").distinct().withColumn("taken", F.lit(True))
    checked = requests.join(existing, "name", "left").withColumn(
        "reason",
        _first_reason(
            [
                ("empty_name", F.col("name").isNull() | (F.col("name") == "")),
                ("name_too_long", F.length("name") > 100),
                ("name_taken", F.col("taken")),
                ("country_too_long", F.length("country") > 50),
                ("contact_too_long", F.length("support_contact") > 100),
            ]
        ),
    )
    first = (
        checked.filter(F.col("reason").isNull())
        .groupBy("name")
        .agg(F.min("request_id").alias("first_request"))
    )
    checked = checked.join(first, "name", "left").withColumn(
        "reason",
        F.coalesce(
            "reason",
            F.when(F.col("request_id") != F.col("first_request"), F.lit("duplicate_name")),
        ),
    )
    accepted = _next_ids(
        checked.filter(F.col("reason").isNull()),
        _max_id(brands, "brand_id"),
        ["request_id"],
        "brand_id",
    ).select("brand_id", "name", "country", "support_contact")
    rejected = checked.filter(F.col("reason").isNotNull()).select("request_id", "reason")
    return brands.unionByName(accepted), rejected


# Machines ------------------------------------------------------------------------------------


def _new_machine(requests: DataFrame) -> DataFrame:
    return requests.select(
        "machine_id",
        "type_id",
        "brand_id",
        "localisation_id",
        "niveau_elevation_machine",
        "date_achat",
        F.lit(0).alias("heures_service_initiales"),
        F.lit(0).cast("decimal(12,2)").alias("heures_fonctionnement_totales"),
        F.lit(ACTIVE).alias("status"),
    )


def _first_per_machine(requests: DataFrame) -> DataFrame:
    """Keep the lowest request_id of each machine_id (an aggregate, safe for repeated ids)."""
    first = requests.groupBy("machine_id").agg(F.min("request_id").alias("request_id"))
    return requests.join(first, ["machine_id", "request_id"], "left_semi")


def insert_missing_machines(machines: DataFrame, requests: DataFrame) -> DataFrame:
    """Insert-if-absent on machine_id: existing machines win, then the lowest request_id.

    No validation beyond the key; an empty id is a key like any other and null ids are skipped.
    Inserted machines start with both hour counters at 0 and status 'Actif'. Merging the same
    requests again changes nothing.
    """
    fresh = requests.filter(F.col("machine_id").isNotNull())
    chosen = _first_per_machine(fresh)
    return insert_missing(machines, _new_machine(chosen), ["machine_id"])


INSERT_MISSING_MACHINES_SQL = """
SELECT * FROM machines
UNION ALL
SELECT machine_id, type_id, brand_id, localisation_id, niveau_elevation_machine, date_achat,
       0 AS heures_service_initiales, CAST(0 AS DECIMAL(12,2)) AS heures_fonctionnement_totales,
       'Actif' AS status
FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.machine_id ORDER BY r.request_id) AS rn
  FROM machine_registrations r
  WHERE r.machine_id IS NOT NULL
    AND r.machine_id NOT IN (SELECT machine_id FROM machines)
) WHERE rn = 1
"""


def add_machines(
    machines: DataFrame,
    requests: DataFrame,
    types: DataFrame,
    brands: DataFrame,
    zones: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Validate machine registrations and add the accepted ones.

    Rejected: a null, empty or over-50-character machine_id, or one already used by the fleet or
    by an earlier accepted request; a null or unknown type_id; a non-null brand_id or
    localisation_id that does not exist. Accepted machines start at 0 hours with status 'Actif',
    whatever the request says. Returns (machines table, rejected requests with request_id and
    reason).
    """
    taken = machines.select("machine_id").withColumn("taken", F.lit(True))
    known_types = types.select("type_id").withColumn("type_ok", F.lit(True))
    known_brands = brands.select("brand_id").withColumn("brand_ok", F.lit(True))
    known_zones = zones.select("localisation_id").withColumn("zone_ok", F.lit(True))
    checked = (
        requests.join(taken, "machine_id", "left")
        .join(known_types, "type_id", "left")
        .join(known_brands, "brand_id", "left")
        .join(known_zones, "localisation_id", "left")
    )
    checked = checked.withColumn(
        "reason",
        _first_reason(
            [
                ("missing_id", F.col("machine_id").isNull() | (F.col("machine_id") == "")),
                ("id_too_long", F.length("machine_id") > 50),
                ("id_taken", F.col("taken")),
                ("missing_type", F.col("type_id").isNull()),
                ("unknown_type", F.col("type_ok").isNull()),
                ("unknown_brand", F.col("brand_id").isNotNull() & F.col("brand_ok").isNull()),
                (
                    "unknown_zone",
                    F.col("localisation_id").isNotNull() & F.col("zone_ok").isNull(),
                ),
            ]
        ),
    )
    valid = checked.filter(F.col("reason").isNull())
    first = valid.groupBy("machine_id").agg(F.min("request_id").alias("first_request"))
    checked = checked.join(first, "machine_id", "left").withColumn(
        "reason",
        F.coalesce(
            "reason",
            F.when(F.col("request_id") != F.col("first_request"), F.lit("duplicate_request")),
        ),
    )
    accepted = _new_machine(checked.filter(F.col("reason").isNull()))
    rejected = checked.filter(F.col("reason").isNotNull()).select("request_id", "reason")
    return machines.unionByName(accepted), rejected


ADD_MACHINES_SQL = """
WITH checked AS (
  SELECT r.*,
    (r.machine_id IS NULL OR r.machine_id = '' OR length(r.machine_id) > 50
     OR r.machine_id IN (SELECT machine_id FROM machines)
     OR r.type_id IS NULL OR r.type_id NOT IN (SELECT type_id FROM machine_types)
     OR (r.brand_id IS NOT NULL AND r.brand_id NOT IN (SELECT brand_id FROM brands))
     OR (r.localisation_id IS NOT NULL
         AND r.localisation_id NOT IN (SELECT localisation_id FROM localisations))) AS bad
  FROM machine_registrations r
),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY machine_id ORDER BY request_id) AS rn
  FROM checked WHERE NOT bad
)
SELECT * FROM machines
UNION ALL
SELECT machine_id, type_id, brand_id, localisation_id, niveau_elevation_machine, date_achat,
       0, CAST(0 AS DECIMAL(12,2)), 'Actif'
FROM firsts WHERE rn = 1
"""


# Zones and provisioning ----------------------------------------------------------------------


def get_or_create_zones(specs: DataFrame, zones: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Resolve every zone name used by the specs, adding absent zones.

    Names match exactly. Absent names get ids after the greatest localisation_id in code-point
    order of name; their type, elevation and description are null. Returns (resolved names as
    (zone_name, localisation_id, created), zones table with the added zones).
    """
    resolved, table = get_or_create(
        zones, specs.select(F.col("zone_name").alias("name")), "name", "localisation_id"
    )
    return resolved.withColumnRenamed("name", "zone_name"), table


GET_OR_CREATE_ZONES_SQL = """
WITH wanted AS (SELECT DISTINCT zone_name FROM provisioning_specs WHERE zone_name IS NOT NULL),
found AS (
  SELECT w.zone_name, z.localisation_id FROM wanted w
  LEFT JOIN localisations z ON z.name = w.zone_name
)
SELECT zone_name, localisation_id, false AS created FROM found WHERE localisation_id IS NOT NULL
UNION ALL
SELECT zone_name,
       CAST((SELECT coalesce(max(localisation_id), 0) FROM localisations)
            + row_number() OVER (ORDER BY zone_name) AS INTEGER),
       true
FROM found WHERE localisation_id IS NULL
"""


def _machine_code(brand_name: Column, code: Column, i: Column) -> Column:
    return F.concat(
        F.upper(F.substring(brand_name, 1, 3)), F.lit("-"), code, F.lit("-"),
        F.format_string("%03d", i),
    )


def provision_machines(
    specs: DataFrame,
    types: DataFrame,
    brands: DataFrame,
    zones: DataFrame,
    machines: DataFrame,
) -> DataFrame:
    """Machines registered by provisioning specs (only the added rows).

    Each spec names a type, a zone and either one brand or, when brand_name is null, every brand
    not in excluded_brands; unknown type or brand names yield nothing. Each (spec, brand) yields
    machine_count machines numbered 1..N with id ``<BRA>-<code>-<NNN>``, where BRA is the upper
    case of the brand name's first three characters. Ids already in the fleet, or produced earlier
    in (spec_id, brand_id, i) order, are skipped. ``zones`` must already hold every spec zone
    (see :func:`get_or_create_zones`).
    """
    typed = lookup(
        specs.withColumnRenamed("date_achat", "spec_date"),
        types.select(F.col("name").alias("type_name"), "type_id"),
        "type_name",
        "inner",
    )
    zoned = lookup(
        typed,
        zones.select(
            F.col("name").alias("zone_name"), "localisation_id",
            F.col("elevation_base").alias("niveau_elevation_machine"),
        ),
        "zone_name",
        "inner",
    )
    brand_cols = brands.select("brand_id", F.col("name").alias("brand"))
    one_brand = zoned.filter(F.col("brand_name").isNotNull()).join(
        brand_cols, F.col("brand_name") == F.col("brand"), "inner"
    )
    # "Every brand" specs take the brand list (a registry dimension) as one array value and
    # expand it per spec, keeping the brands not excluded: no pairing join is planned.
    all_brands = brand_cols.agg(F.collect_list(F.struct("brand_id", "brand"))).scalar()
    every_brand = (
        zoned.filter(F.col("brand_name").isNull())
        .withColumn("_brands", all_brands)
        .withColumn("_b", F.explode("_brands"))
        .select("*", "_b.brand_id", "_b.brand")
        .drop("_brands", "_b")
        .filter(~F.coalesce(F.array_contains("excluded_brands", F.col("brand")), F.lit(False)))
    )
    pairs = one_brand.unionByName(every_brand)
    numbered = pairs.filter(F.col("machine_count") >= 1).withColumn(
        "i", F.explode(F.sequence(F.lit(1), F.col("machine_count")))
    )
    produced = numbered.select(
        _machine_code(F.col("brand"), F.col("code"), F.col("i")).alias("machine_id"),
        F.struct("spec_id", "brand_id", "i").alias("rank"),
        "type_id",
        "brand_id",
        "localisation_id",
        "niveau_elevation_machine",
        F.col("spec_date").alias("date_achat"),
    )
    first = produced.groupBy("machine_id").agg(F.min("rank").alias("rank"))
    kept = produced.join(first, ["machine_id", "rank"], "left_semi").join(
        machines.select("machine_id"), "machine_id", "left_anti"
    )
    return _new_machine(kept)


# Configurations ------------------------------------------------------------------------------

# Values a backfilled configuration takes by machine type name; the last entry of each is the
# value for any other type.
BACKFILL_BY_TYPE: dict[str, dict[str, float]] = {
    "temp_threshold_max": {
        "Broyeur": 90, "Foreuse": 88, "Pompe": 75, "Excavatrice": 92, "Camion": 95, None: 85,
    },
    "pressure_nominal_bar": {
        "Broyeur": 160, "Foreuse": 210, "Pompe": 12, "Excavatrice": 320, "Camion": 35, None: 100,
    },
    "avg_consumption_kwh": {
        "Camion": 48, "Broyeur": 38, "Foreuse": 15, "Excavatrice": 28, None: 22,
    },
}

# Column defaults of a configuration row; thresholds not listed default to null.
CONFIG_DEFAULTS: dict[str, float] = {
    "idle_time_max_pct": 15,
    "vibration_threshold_mm_s": 5,
    "vibration_acceleration_g_max": 2,
    "silicon_ppm_max": 20,
    "water_ppm_max": 500,
    "tbn_min": 6,
    "oil_pressure_min_bar": 3.5,
    "exhaust_temp_max_c": 650,
    "turbo_pressure_max_bar": 2.5,
    "filter_diff_pressure_max_bar": 1.5,
}


def _by_type(column: str, type_name: Column) -> Column:
    values = BACKFILL_BY_TYPE[column]
    expr = None
    for name, value in values.items():
        if name is None:
            continue
        cond = type_name == F.lit(name)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(values[None]))


def _threshold_value(column: str, type_name: Column) -> Column:
    if column in BACKFILL_BY_TYPE:
        value = _by_type(column, type_name)
    elif column in CONFIG_DEFAULTS:
        value = F.lit(CONFIG_DEFAULTS[column])
    else:
        value = F.lit(None)
    precision, scale = next((p, s) for n, p, s in schemas.THRESHOLDS if n == column)
    return value.cast(f"decimal({precision},{scale})").alias(column)


def backfill_configs(
    configs: DataFrame, machines: DataFrame, types: DataFrame
) -> DataFrame:
    """Default configurations for every (type_id, brand_id) of the fleet that has none.

    Both ids must be non-null. Temperature limit, nominal pressure and average consumption depend
    on the type name; the other thresholds take column defaults. New config_ids follow the
    greatest existing one in (type_id, brand_id) order. Returns only the added rows.
    """
    pairs = (
        machines.filter(F.col("type_id").isNotNull() & F.col("brand_id").isNotNull())
        .select("type_id", "brand_id")
        .distinct()
        .join(configs.select("type_id", "brand_id"), ["type_id", "brand_id"], "left_anti")
    )
    named = lookup(pairs, types.select("type_id", F.col("name").alias("type_name")), "type_id")
    numbered = _next_ids(named, _max_id(configs, "config_id"), ["type_id", "brand_id"], "config_id")
    return numbered.select(
        "config_id",
        "type_id",
        "brand_id",
        *[_threshold_value(c, F.col("type_name")) for c in schemas.THRESHOLD_NAMES],
    )


def _sql_backfill_value(column: str) -> str:
    precision, scale = next((p, s) for n, p, s in schemas.THRESHOLDS if n == column)
    if column in BACKFILL_BY_TYPE:
        values = BACKFILL_BY_TYPE[column]
        whens = " ".join(f"WHEN '{n}' THEN {v}" for n, v in values.items() if n is not None)
        value = f"CASE t.name {whens} ELSE {values[None]} END"
    elif column in CONFIG_DEFAULTS:
        value = str(CONFIG_DEFAULTS[column])
    else:
        value = "NULL"
    return f"CAST({value} AS DECIMAL({precision},{scale})) AS {column}"


BACKFILL_CONFIGS_SQL = f"""
WITH pairs AS (
  SELECT DISTINCT type_id, brand_id FROM machines
  WHERE type_id IS NOT NULL AND brand_id IS NOT NULL
    AND (type_id, brand_id) NOT IN (
      SELECT (type_id, brand_id) FROM machine_configurations
      WHERE type_id IS NOT NULL AND brand_id IS NOT NULL)
)
SELECT CAST((SELECT coalesce(max(config_id), 0) FROM machine_configurations)
            + row_number() OVER (ORDER BY p.type_id, p.brand_id) AS INTEGER) AS config_id,
       p.type_id, p.brand_id,
       {", ".join(_sql_backfill_value(c) for c in schemas.THRESHOLD_NAMES)}
FROM pairs p LEFT JOIN machine_types t ON t.type_id = p.type_id
"""


def add_configs_by_name(
    configs: DataFrame, requests: DataFrame, types: DataFrame, brands: DataFrame, order: str
) -> DataFrame:
    """Insert configurations addressed by type name and brand name.

    ``requests`` has ``type_name``, ``brand_name`` and any threshold columns (missing ones take
    their column default). Names resolve exactly; a request naming an unknown type or brand
    inserts nothing, and a (type, brand) pair that already has a configuration keeps it. The
    request of a pair with the smallest ``order`` column wins. New config_ids follow the greatest existing one in (type_id,
    brand_id) order. Returns the whole configuration table.
    """
    resolved = lookup(
        requests, types.select(F.col("name").alias("type_name"), "type_id"), "type_name", "inner"
    )
    resolved = lookup(
        resolved, brands.select(F.col("name").alias("brand_name"), "brand_id"), "brand_name", "inner"
    )
    fresh = resolved.join(configs.select("type_id", "brand_id"), ["type_id", "brand_id"], "left_anti")
    fresh = fresh.withColumn(
        "_n", F.row_number().over(Window.partitionBy("type_id", "brand_id").orderBy(order))
    ).filter("_n = 1")
    numbered = _next_ids(fresh, _max_id(configs, "config_id"), ["type_id", "brand_id"], "config_id")
    given = set(requests.columns)
    rows = numbered.select(
        "config_id",
        "type_id",
        "brand_id",
        *[
            F.col(c).cast(f"decimal({p},{s})").alias(c)
            if c in given
            else F.lit(CONFIG_DEFAULTS.get(c)).cast(f"decimal({p},{s})").alias(c)
            for c, p, s in schemas.THRESHOLDS
        ],
    )
    return configs.unionByName(rows)


def update_configs(configs: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply threshold changes: the latest update of each configuration replaces its nine editable
    thresholds, nulls included (an omitted field becomes null).

    Updates of unknown configurations change nothing; among updates sharing the latest time, one
    is taken whole. The latest update is found with a max over (submitted_at, values), which
    Spark aggregates partially, so a configuration with many updates costs no skewed task.
    """
    edits = schemas.EDITABLE_THRESHOLDS
    latest = updates.groupBy("config_id").agg(
        F.max(F.struct("submitted_at", *edits)).alias("u")
    )
    merged = configs.join(latest, "config_id", "left")
    return merged.select(
        "config_id",
        "type_id",
        "brand_id",
        *[
            F.when(F.col("u").isNotNull(), F.col("u")[c]).otherwise(F.col(c)).alias(c)
            if c in edits
            else F.col(c)
            for c in schemas.THRESHOLD_NAMES
        ],
    )


UPDATE_CONFIGS_SQL = f"""
WITH latest AS (
  SELECT * FROM (
    SELECT u.*, row_number() OVER (PARTITION BY config_id ORDER BY submitted_at DESC,
      {", ".join(f"{c} DESC NULLS LAST" for c in schemas.EDITABLE_THRESHOLDS)}) AS rn
    FROM config_updates u) WHERE rn = 1
)
SELECT c.config_id, c.type_id, c.brand_id,
       {", ".join(
           f"CASE WHEN l.config_id IS NULL THEN c.{n} ELSE l.{n} END AS {n}"
           if n in schemas.EDITABLE_THRESHOLDS else f"c.{n}"
           for n in schemas.THRESHOLD_NAMES)}
FROM machine_configurations c LEFT JOIN latest l ON l.config_id = c.config_id
"""


# Maintenance ---------------------------------------------------------------------------------


def record_maintenance(
    log: DataFrame, machines: DataFrame, new: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Record interventions and set every serviced machine back to 'Actif'.

    A row is rejected (changing nothing) when its date is null or its non-null machine_id is not
    a registered machine; rows with a null machine_id are accepted and change no machine.
    Returns (maintenance log, machines table, rejected rows with log_id and reason); write the
    first two together.
    """
    known = machines.select("machine_id").withColumn("known", F.lit(True))
    checked = new.join(known, "machine_id", "left").withColumn(
        "reason",
        _first_reason(
            [
                ("missing_date", F.col("date_intervention").isNull()),
                ("unknown_machine", F.col("machine_id").isNotNull() & F.col("known").isNull()),
            ]
        ),
    )
    accepted = checked.filter(F.col("reason").isNull()).select(*log.columns)
    serviced = (
        accepted.filter(F.col("machine_id").isNotNull())
        .select("machine_id")
        .distinct()
        .withColumn("serviced", F.lit(True))
    )
    updated = machines.join(serviced, "machine_id", "left").select(
        *[
            F.when(F.col("serviced"), F.lit(ACTIVE)).otherwise(F.col("status")).alias("status")
            if c == "status"
            else F.col(c)
            for c in machines.columns
        ]
    )
    rejected = checked.filter(F.col("reason").isNotNull()).select("log_id", "reason")
    return log.unionByName(accepted), updated, rejected


RECORD_MAINTENANCE_SQL = """
SELECT m.machine_id, m.type_id, m.brand_id, m.localisation_id, m.niveau_elevation_machine,
       m.date_achat, m.heures_service_initiales, m.heures_fonctionnement_totales,
       CASE WHEN m.machine_id IN (SELECT machine_id FROM maintenance_log
                                  WHERE date_intervention IS NOT NULL)
            THEN 'Actif' ELSE m.status END AS status
FROM machines m
"""
