"""Creating a new fleet store: the ten registry and telemetry tables, typed and empty, with the
machine types and zones every fleet starts with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orefleet import schemas
from orefleet.sources.store import FleetStore

# Tables of a fleet store, as declared by the fleet schema.
FLEET_TABLES = [
    "brands",
    "machine_types",
    "localisations",
    "machine_configurations",
    "machines",
    "maintenance_plan",
    "ventilation_fans",
    "sensor_data",
    "ventilation_log",
    "maintenance_log",
]

# Machine types a new store starts with, in id order.
SEED_TYPES = ["Broyeur", "Foreuse", "Pompe", "Excavatrice", "Camion"]

# Zones a new store starts with, in id order: (name, type, base elevation in metres).
SEED_ZONES = [
    ("Surface - Zone Nord", "Surface", 1250),
    ("Surface - Zone Sud", "Surface", 1280),
    ("Niveau -100", "Souterrain", -100),
    ("Niveau -450", "Souterrain", -450),
    ("Niveau -800", "Souterrain", -800),
]


def _seed(table: DataFrame, rows: DataFrame, id_col: str) -> DataFrame:
    """Add seed rows whose name is not taken, numbered after the greatest id in seed order."""
    start = F.coalesce(table.agg(F.max(id_col)).scalar(), F.lit(0))
    fresh = rows.join(table.select("name"), "name", "left_anti")
    numbered = fresh.withColumn(
        id_col, (start + F.row_number().over(Window.orderBy("seq"))).cast("int")
    )
    return table.unionByName(numbered.select(*table.columns))


def init_tables(spark: SparkSession, root: str) -> FleetStore:
    """Create (or complete) a fleet store at ``root`` in one commit.

    Tables that do not exist yet are created empty with their declared types; the seed machine
    types and zones are added unless a row of that name exists. Running it again changes
    nothing.
    """
    store = FleetStore(spark, root)
    current: dict[str, DataFrame] = {}
    changed: dict[str, DataFrame] = {}
    for name in FLEET_TABLES:
        if store.version_of(name) is None:
            current[name] = spark.createDataFrame([], schemas.TABLES[name])
            changed[name] = current[name]
        else:
            current[name] = store.read(name)
    types = spark.createDataFrame(
        [(i, t, None, None) for i, t in enumerate(SEED_TYPES)],
        "seq int, name string, description string, icon_name string",
    )
    zones = spark.createDataFrame(
        [(i, *z, None) for i, z in enumerate(SEED_ZONES)],
        "seq int, name string, type string, elevation_base int, description string",
    )
    for name, seeds, id_col in [
        ("machine_types", types, "type_id"),
        ("localisations", zones, "localisation_id"),
    ]:
        missing = seeds.join(current[name].select("name"), "name", "left_anti")
        if missing.limit(1).count() > 0:
            changed[name] = _seed(current[name], seeds, id_col)
    if changed:
        store.commit(changed)
    return store


def seeded_rows(store: FleetStore, known: dict[str, DataFrame]) -> DataFrame:
    """Machine types and zones of a store; ``added`` marks those that came after the known ones."""

    def rows(name: str, id_col: str, zone_type: Column, elevation: Column) -> DataFrame:
        last = known[name].agg(F.max(id_col)).scalar()
        return store.read(name).select(
            F.lit(name).alias("table_name"),
            F.col(id_col).alias("id"),
            "name",
            zone_type.cast("string").alias("zone_type"),
            elevation.cast("int").alias("elevation_base"),
            F.coalesce(F.col(id_col) > last, F.lit(True)).alias("added"),
        )

    types = rows("machine_types", "type_id", F.lit(None), F.lit(None))
    return types.unionByName(
        rows("localisations", "localisation_id", F.col("type"), F.col("elevation_base"))
    )
