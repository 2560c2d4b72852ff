"""Integrity checks of the registry and telemetry tables against their declared rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Column length limits, in characters: table -> [(column, limit)].
LENGTH_LIMITS: dict[str, list[tuple[str, int]]] = {
    "brands": [("name", 100), ("country", 50), ("support_contact", 100)],
    "machine_types": [("name", 50), ("icon_name", 50)],
    "localisations": [("name", 100), ("type", 20)],
    "machines": [("machine_id", 50), ("status", 20)],
    "sensor_data": [("machine_id", 50), ("alert_label", 100)],
    "maintenance_log": [("machine_id", 50), ("technicien", 100)],
}

# First column (primary key) of each checked table.
PRIMARY_KEYS: dict[str, str] = {
    "brands": "brand_id",
    "machine_types": "type_id",
    "localisations": "localisation_id",
    "machine_configurations": "config_id",
    "machines": "machine_id",
    "sensor_data": "id",
    "maintenance_log": "log_id",
}

# Foreign keys: (table, column) -> (referenced table, referenced column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("machine_configurations", "type_id", "machine_types", "type_id"),
    ("machine_configurations", "brand_id", "brands", "brand_id"),
    ("machines", "type_id", "machine_types", "type_id"),
    ("machines", "brand_id", "brands", "brand_id"),
    ("machines", "localisation_id", "localisations", "localisation_id"),
    ("sensor_data", "machine_id", "machines", "machine_id"),
    ("maintenance_log", "machine_id", "machines", "machine_id"),
]

UNIQUE_NAMES = ["brands", "machine_types", "localisations"]
NOT_NULL: list[tuple[str, str]] = [
    ("brands", "name"),
    ("machine_types", "name"),
    ("localisations", "name"),
    ("maintenance_log", "date_intervention"),
]
ZONE_TYPES = ["Surface", "Souterrain"]


def _rows(df: DataFrame, table: str, rule: str, column: str, key: Column) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.lit(column).alias("column_name"),
        key.cast("string").alias("row_key"),
    )


def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken key, uniqueness, not-null, check, length and foreign-key rule, one row per
    (table_name, rule, column_name, row_key).

    ``row_key`` is the offending row's first column as text, or the repeated value for key and
    uniqueness rules; a (type_id, brand_id) pair is written 'type_id,brand_id'. Nulls pass every
    rule except not_null and primary_key.
    """
    parts: list[DataFrame] = []
    for table, pk in PRIMARY_KEYS.items():
        df = tables[table]
        parts.append(
            _rows(
                df.groupBy(pk).agg(F.count(F.lit(1)).alias("n")).filter(
                    F.col(pk).isNull() | (F.col("n") > 1)
                ),
                table, "primary_key", pk, F.col(pk),
            )
        )
    for table in UNIQUE_NAMES:
        df = tables[table]
        repeated = df.filter(F.col("name").isNotNull()).groupBy("name").count().filter("count > 1")
        parts.append(_rows(repeated, table, "unique", "name", F.col("name")))
    configs = tables["machine_configurations"]
    pair = F.concat_ws(",", F.col("type_id").cast("string"), F.col("brand_id").cast("string"))
    repeated_pairs = (
        configs.filter(F.col("type_id").isNotNull() & F.col("brand_id").isNotNull())
        .groupBy("type_id", "brand_id")
        .count()
        .filter("count > 1")
    )
    parts.append(
        _rows(repeated_pairs, "machine_configurations", "unique", "type_id,brand_id", pair)
    )
    for table, column in NOT_NULL:
        df = tables[table]
        parts.append(
            _rows(df.filter(F.col(column).isNull()), table, "not_null", column,
                  F.col(PRIMARY_KEYS[table]))
        )
    zones = tables["localisations"]
    parts.append(
        _rows(
            zones.filter(F.col("type").isNotNull() & ~F.col("type").isin(*ZONE_TYPES)),
            "localisations", "check", "type", F.col("localisation_id"),
        )
    )
    for table, limits in LENGTH_LIMITS.items():
        df = tables[table]
        for column, limit in limits:
            parts.append(
                _rows(df.filter(F.length(column) > limit), table, "length", column,
                      F.col(PRIMARY_KEYS[table]))
            )
    for table, column, ref_table, ref_column in FOREIGN_KEYS:
        df = tables[table]
        pk = PRIMARY_KEYS[table]
        ref = tables[ref_table].select(F.col(ref_column).alias(column)).distinct()
        # Find the unknown values first (one row per distinct value, aggregated before any
        # shuffle), then pick the offending rows with a semi join on that set; adaptive
        # execution broadcasts it at run time when its measured size is small.
        unknown = (
            df.filter(F.col(column).isNotNull()).select(column).distinct()
            .join(ref, column, "left_anti")
        )
        offending = df.select(pk, column).join(unknown, column, "left_semi")
        parts.append(_rows(offending, table, "foreign_key", column, F.col(pk)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def _sql_constraints() -> str:
    parts = []
    for table, pk in PRIMARY_KEYS.items():
        parts.append(
            f"SELECT '{table}', 'primary_key', '{pk}', CAST({pk} AS VARCHAR) FROM {table} "
            f"GROUP BY {pk} HAVING {pk} IS NULL OR count(*) > 1"
        )
    for table in UNIQUE_NAMES:
        parts.append(
            f"SELECT '{table}', 'unique', 'name', name FROM {table} WHERE name IS NOT NULL "
            f"GROUP BY name HAVING count(*) > 1"
        )
    parts.append(
        "SELECT 'machine_configurations', 'unique', 'type_id,brand_id', "
        "CAST(type_id AS VARCHAR) || ',' || CAST(brand_id AS VARCHAR) "
        "FROM machine_configurations WHERE type_id IS NOT NULL AND brand_id IS NOT NULL "
        "GROUP BY type_id, brand_id HAVING count(*) > 1"
    )
    for table, column in NOT_NULL:
        parts.append(
            f"SELECT '{table}', 'not_null', '{column}', CAST({PRIMARY_KEYS[table]} AS VARCHAR) "
            f"FROM {table} WHERE {column} IS NULL"
        )
    parts.append(
        "SELECT 'localisations', 'check', 'type', CAST(localisation_id AS VARCHAR) "
        "FROM localisations WHERE type IS NOT NULL AND type NOT IN ('Surface', 'Souterrain')"
    )
    for table, limits in LENGTH_LIMITS.items():
        for column, limit in limits:
            parts.append(
                f"SELECT '{table}', 'length', '{column}', CAST({PRIMARY_KEYS[table]} AS VARCHAR) "
                f"FROM {table} WHERE length({column}) > {limit}"
            )
    for table, column, ref_table, ref_column in FOREIGN_KEYS:
        parts.append(
            f"SELECT '{table}', 'foreign_key', '{column}', CAST({PRIMARY_KEYS[table]} AS VARCHAR) "
            f"FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN "
            f"(SELECT {ref_column} FROM {ref_table} WHERE {ref_column} IS NOT NULL)"
        )
    body = " UNION ".join(parts)
    return f"SELECT * FROM ({body}) v(table_name, rule, column_name, row_key)"


CONSTRAINT_VIOLATIONS_SQL = _sql_constraints()
