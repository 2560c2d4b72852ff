"""Table layouts of the fleet store and the constants tied to them.

Every table is read with an explicit schema; nothing is inferred. Column names and label values
are the fleet's own (French names included), so fleet exports load unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Telemetry metrics of one reading, in message order: (column, precision, scale).
METRICS: list[tuple[str, int, int]] = [
    ("fuel_consumption_lh", 10, 2),
    ("amperage", 10, 4),
    ("idle_time_pct", 5, 2),
    ("vibration_rms_mm_s", 10, 4),
    ("vibration_accel_g", 10, 4),
    ("hours_hmr", 12, 2),
    ("cycle_speed_s", 10, 2),
    ("oil_viscosity_cst", 10, 2),
    ("silicon_ppm", 10, 2),
    ("water_ppm", 10, 2),
    ("tbn_value", 10, 2),
    ("oil_temp_c", 10, 2),
    ("oil_pressure_bar", 10, 2),
    ("exhaust_temp_c", 10, 2),
    ("turbo_boost_bar", 10, 2),
    ("filter_diff_pressure_bar", 10, 2),
    ("ambient_temp", 5, 2),
    ("humidity_percent", 5, 2),
]
METRIC_NAMES: list[str] = [m[0] for m in METRICS]

# Label stored on a healthy reading; anything else that is not null is an alert.
NORMAL_LABEL = "Normal"
MAX_LABEL_LENGTH = 100

# Threshold columns of machine_configurations, in table order, with their decimal type.
THRESHOLDS: list[tuple[str, int, int]] = [
    ("fuel_consumption_max_lh", 10, 2),
    ("amperage_max_a", 10, 2),
    ("idle_time_max_pct", 5, 2),
    ("temp_threshold_max", 10, 2),
    ("vibration_threshold_mm_s", 10, 2),
    ("vibration_acceleration_g_max", 10, 2),
    ("cycle_time_nominal_s", 10, 2),
    ("oil_viscosity_min_cst", 10, 2),
    ("oil_viscosity_max_cst", 10, 2),
    ("silicon_ppm_max", 10, 2),
    ("water_ppm_max", 10, 2),
    ("tbn_min", 10, 2),
    ("oil_pressure_min_bar", 10, 2),
    ("pressure_nominal_bar", 10, 2),
    ("exhaust_temp_max_c", 10, 2),
    ("turbo_pressure_max_bar", 10, 2),
    ("filter_diff_pressure_max_bar", 10, 2),
    ("avg_consumption_kwh", 10, 2),
]
THRESHOLD_NAMES: list[str] = [t[0] for t in THRESHOLDS]

# Limit/metric pairs checked against each reading. Upper limits fire when the metric is strictly
# above the limit, lower limits when it is strictly below.
UPPER_LIMITS: list[tuple[str, str]] = [
    ("fuel_consumption_max_lh", "fuel_consumption_lh"),
    ("amperage_max_a", "amperage"),
    ("idle_time_max_pct", "idle_time_pct"),
    ("temp_threshold_max", "oil_temp_c"),
    ("vibration_threshold_mm_s", "vibration_rms_mm_s"),
    ("vibration_acceleration_g_max", "vibration_accel_g"),
    ("oil_viscosity_max_cst", "oil_viscosity_cst"),
    ("silicon_ppm_max", "silicon_ppm"),
    ("water_ppm_max", "water_ppm"),
    ("exhaust_temp_max_c", "exhaust_temp_c"),
    ("turbo_pressure_max_bar", "turbo_boost_bar"),
    ("filter_diff_pressure_max_bar", "filter_diff_pressure_bar"),
]
LOWER_LIMITS: list[tuple[str, str]] = [
    ("oil_viscosity_min_cst", "oil_viscosity_cst"),
    ("tbn_min", "tbn_value"),
    ("oil_pressure_min_bar", "oil_pressure_bar"),
]

# The nine thresholds an operator may edit through a configuration update.
EDITABLE_THRESHOLDS: list[str] = [
    "fuel_consumption_max_lh",
    "amperage_max_a",
    "idle_time_max_pct",
    "temp_threshold_max",
    "vibration_threshold_mm_s",
    "vibration_acceleration_g_max",
    "oil_pressure_min_bar",
    "pressure_nominal_bar",
    "exhaust_temp_max_c",
]


def _dec(p: int, s: int) -> T.DecimalType:
    return T.DecimalType(p, s)


def _fields(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


BRANDS = _fields(
    ("brand_id", T.IntegerType()),
    ("name", T.StringType()),
    ("country", T.StringType()),
    ("support_contact", T.StringType()),
)

MACHINE_TYPES = _fields(
    ("type_id", T.IntegerType()),
    ("name", T.StringType()),
    ("description", T.StringType()),
    ("icon_name", T.StringType()),
)

LOCALISATIONS = _fields(
    ("localisation_id", T.IntegerType()),
    ("name", T.StringType()),
    ("type", T.StringType()),
    ("elevation_base", T.IntegerType()),
    ("description", T.StringType()),
)

MACHINE_CONFIGURATIONS = _fields(
    ("config_id", T.IntegerType()),
    ("type_id", T.IntegerType()),
    ("brand_id", T.IntegerType()),
    *[(n, _dec(p, s)) for n, p, s in THRESHOLDS],
)

MACHINES = _fields(
    ("machine_id", T.StringType()),
    ("type_id", T.IntegerType()),
    ("brand_id", T.IntegerType()),
    ("localisation_id", T.IntegerType()),
    ("niveau_elevation_machine", T.IntegerType()),
    ("date_achat", T.DateType()),
    ("heures_service_initiales", T.IntegerType()),
    ("heures_fonctionnement_totales", _dec(12, 2)),
    ("status", T.StringType()),
)

WEAR_METALS = T.MapType(T.StringType(), T.DoubleType())

_METRIC_FIELDS = [(n, _dec(p, s)) for n, p, s in METRICS]
# Stored column order: wear_metals_ppm sits between silicon_ppm and water_ppm.
_split = METRIC_NAMES.index("water_ppm")
SENSOR_DATA = _fields(
    ("id", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("machine_id", T.StringType()),
    *_METRIC_FIELDS[:_split],
    ("wear_metals_ppm", WEAR_METALS),
    *_METRIC_FIELDS[_split:],
    ("alert_label", T.StringType()),
)
SENSOR_COLUMNS: list[str] = SENSOR_DATA.fieldNames()

TELEMETRY_MESSAGES = _fields(
    ("msg_offset", T.LongType()),
    ("received_at", T.TimestampType()),
    ("value", T.StringType()),
)

MAINTENANCE_LOG = _fields(
    ("log_id", T.LongType()),
    ("machine_id", T.StringType()),
    ("date_intervention", T.DateType()),
    ("technicien", T.StringType()),
    ("cout_pieces", _dec(10, 2)),
    ("observations", T.StringType()),
)

CONFIG_UPDATES = _fields(
    ("config_id", T.IntegerType()),
    ("submitted_at", T.TimestampType()),
    *[(n, _dec(p, s)) for n, p, s in THRESHOLDS if n in EDITABLE_THRESHOLDS],
)

MACHINE_REGISTRATIONS = _fields(
    ("request_id", T.LongType()),
    ("requested_at", T.TimestampType()),
    ("machine_id", T.StringType()),
    ("type_id", T.IntegerType()),
    ("brand_id", T.IntegerType()),
    ("localisation_id", T.IntegerType()),
    ("niveau_elevation_machine", T.IntegerType()),
    ("date_achat", T.DateType()),
    ("status", T.StringType()),
)

PROVISIONING_SPECS = _fields(
    ("spec_id", T.IntegerType()),
    ("type_name", T.StringType()),
    ("brand_name", T.StringType()),
    ("excluded_brands", T.ArrayType(T.StringType())),
    ("code", T.StringType()),
    ("machine_count", T.IntegerType()),
    ("zone_name", T.StringType()),
    ("date_achat", T.DateType()),
)

BRAND_REQUESTS = _fields(
    ("request_id", T.IntegerType()),
    ("name", T.StringType()),
    ("country", T.StringType()),
    ("support_contact", T.StringType()),
)

# Declared by the fleet schema but filled by no job; kept so that a store can be created whole.
MAINTENANCE_PLAN = _fields(
    ("plan_id", T.IntegerType()),
    ("machine_id", T.StringType()),
    ("intervalle_jours", T.IntegerType()),
    ("intervalle_heures", T.IntegerType()),
    ("description_tache", T.StringType()),
    ("est_critique", T.BooleanType()),
)
VENTILATION_FANS = _fields(
    ("fan_id", T.StringType()),
    ("zone_name", T.StringType()),
    ("niveau_profondeur", T.IntegerType()),
    ("debit_air_max", _dec(10, 2)),
    ("puissance_nominale_kw", _dec(10, 2)),
    ("status", T.StringType()),
)
VENTILATION_LOG = _fields(
    ("log_id", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("fan_id", T.StringType()),
    ("vitesse_rotation_rpm", T.IntegerType()),
    ("amp_consommee", _dec(10, 2)),
    ("debit_air_actuel", _dec(10, 2)),
)

# Result tables written by the batch jobs.
SPARK_STATS_ANOMALIES = _fields(
    ("machine_id", T.StringType()),
    ("alert_label", T.StringType()),
    ("nombre_alertes", T.LongType()),
)
SPARK_STATS_MODELS = _fields(
    ("type_id", T.IntegerType()),
    ("brand_id", T.IntegerType()),
    ("temp_moyenne", _dec(14, 6)),
    ("vibration_moyenne", _dec(14, 8)),
    ("total_releves", T.LongType()),
)
PREDICTIVE_ALERTS = _fields(
    ("machine_id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("actual_label", T.StringType()),
    ("predicted_anomaly_flag", T.DoubleType()),
)
ANOMALY_SIGNATURES = _fields(
    ("id", T.LongType()),
    ("vector", T.ArrayType(T.DoubleType())),
    ("machine_id", T.StringType()),
    ("alert_label", T.StringType()),
    ("timestamp", T.TimestampType()),
)

TABLES: dict[str, T.StructType] = {
    "brands": BRANDS,
    "machine_types": MACHINE_TYPES,
    "localisations": LOCALISATIONS,
    "machine_configurations": MACHINE_CONFIGURATIONS,
    "machines": MACHINES,
    "sensor_data": SENSOR_DATA,
    "telemetry_messages": TELEMETRY_MESSAGES,
    "maintenance_log": MAINTENANCE_LOG,
    "config_updates": CONFIG_UPDATES,
    "machine_registrations": MACHINE_REGISTRATIONS,
    "provisioning_specs": PROVISIONING_SPECS,
    "brand_requests": BRAND_REQUESTS,
    "maintenance_plan": MAINTENANCE_PLAN,
    "ventilation_fans": VENTILATION_FANS,
    "ventilation_log": VENTILATION_LOG,
    "spark_stats_anomalies": SPARK_STATS_ANOMALIES,
    "spark_stats_models": SPARK_STATS_MODELS,
    "predictive_alerts": PREDICTIVE_ALERTS,
    "anomaly_signatures": ANOMALY_SIGNATURES,
}
