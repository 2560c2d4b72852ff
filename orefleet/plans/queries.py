"""Read-only fleet queries over a folder of tables.

Each function takes a session and the folder holding the fleet tables (one ``<name>.parquet`` per
table), runs one report and returns it as a DataFrame. Reports that change tables (registry
merges, ingest, result-table jobs) never touch that folder: they write to a fresh folder under the
session's checkpoint root and return what they wrote, read back. The jobs themselves live in
:mod:`orefleet.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orefleet.operators import (
    breaches,
    classifier,
    fleet,
    forecast,
    incidents,
    ingest,
    monitoring,
    quality,
    registry,
    similarity,
    stats,
)
from orefleet.plans import jobs
from orefleet.session import fresh_folder
from orefleet.sources import batches, setup, tables
from orefleet.sources.tables import read_table

# Time range of the dashboard panels served by metric_series.
PANEL_START = "2026-06-01 00:00:00"
PANEL_END = "2026-06-02 00:00:00"


def _t(spark: SparkSession, location: str, name: str) -> DataFrame:
    return read_table(spark, location, name)


# Monitoring ------------------------------------------------------------------------------------


def latest_readings(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.latest_readings(
        _t(spark, location, "sensor_data"),
        _t(spark, location, "machines"),
        _t(spark, location, "machine_configurations"),
    )


def machine_stats(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.machine_stats(_t(spark, location, "sensor_data"))


def recent_alerts(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.recent_alerts(_t(spark, location, "sensor_data"))


def machine_detail(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.machine_detail(_t(spark, location, "sensor_data"))


def ingest_summary(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.ingest_summary(_t(spark, location, "sensor_data"))


def alert_count_window(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.alert_count(_t(spark, location, "sensor_data"))


def machine_availability(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.machine_availability(
        _t(spark, location, "sensor_data"), _t(spark, location, "machines")
    )


def fleet_overview(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.fleet_overview(
        _t(spark, location, "sensor_data"), _t(spark, location, "machines")
    )


def metric_series(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.metric_series(_t(spark, location, "sensor_data"), PANEL_START, PANEL_END)


def active_alerts(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.active_alerts(_t(spark, location, "sensor_data"))


# Statistics ------------------------------------------------------------------------------------


def top_anomalies(spark: SparkSession, location: str) -> DataFrame:
    return stats.top_anomalies(stats.anomaly_counts(_t(spark, location, "sensor_data")))


def model_stats(spark: SparkSession, location: str) -> DataFrame:
    return stats.model_stats(_t(spark, location, "sensor_data"), _t(spark, location, "machines"))


def model_report(spark: SparkSession, location: str) -> DataFrame:
    return stats.model_report(
        model_stats(spark, location),
        _t(spark, location, "machine_types"),
        _t(spark, location, "brands"),
    )


# Fleet registry listings ---------------------------------------------------------------------

# Listing page served by machine_page.
PAGE = 2
PER_PAGE = 10


def lookup_lists(spark: SparkSession, location: str) -> DataFrame:
    return fleet.lookup_lists(
        _t(spark, location, "brands"),
        _t(spark, location, "machine_types"),
        _t(spark, location, "localisations"),
    )


def machine_page(spark: SparkSession, location: str) -> DataFrame:
    return fleet.machine_page(
        _t(spark, location, "machines"),
        _t(spark, location, "machine_types"),
        _t(spark, location, "brands"),
        _t(spark, location, "localisations"),
        page=PAGE,
        per_page=PER_PAGE,
    )


def page_info(spark: SparkSession, location: str) -> DataFrame:
    return fleet.page_info(_t(spark, location, "machines"), per_page=PER_PAGE)


def config_catalog(spark: SparkSession, location: str) -> DataFrame:
    return fleet.config_catalog(
        _t(spark, location, "machine_configurations"),
        _t(spark, location, "machine_types"),
        _t(spark, location, "brands"),
    )


def machine_roster(spark: SparkSession, location: str) -> DataFrame:
    return fleet.machine_roster(_t(spark, location, "machines"), _t(spark, location, "machine_types"))


def recent_maintenance(spark: SparkSession, location: str) -> DataFrame:
    return fleet.recent_maintenance(_t(spark, location, "maintenance_log"))


# Threshold checks ----------------------------------------------------------------------------


def _rmc(spark: SparkSession, location: str):
    return (
        _t(spark, location, "sensor_data"),
        _t(spark, location, "machines"),
        _t(spark, location, "machine_configurations"),
    )


def threshold_breaches(spark: SparkSession, location: str) -> DataFrame:
    return breaches.threshold_breaches(*_rmc(spark, location))


def breach_counts_by_model(spark: SparkSession, location: str) -> DataFrame:
    return breaches.breach_counts_by_model(*_rmc(spark, location))


def label_breach_agreement(spark: SparkSession, location: str) -> DataFrame:
    return breaches.label_breach_agreement(*_rmc(spark, location))


def machine_health_snapshot(spark: SparkSession, location: str) -> DataFrame:
    return breaches.machine_health_snapshot(
        _t(spark, location, "machines"),
        _t(spark, location, "sensor_data"),
        _t(spark, location, "machine_configurations"),
        _t(spark, location, "maintenance_log"),
    )


# Ingest ---------------------------------------------------------------------------------------


def decode_messages(spark: SparkSession, location: str) -> DataFrame:
    return ingest.decode_messages(_t(spark, location, "telemetry_messages"))


def validate_messages(spark: SparkSession, location: str) -> DataFrame:
    return ingest.validate_messages(
        _t(spark, location, "telemetry_messages"), _t(spark, location, "machines")
    )


def _ingest(spark: SparkSession, location: str, time: str) -> DataFrame:
    target = fresh_folder(spark, f"ingest-{time}")
    jobs.ingest_batch(
        _t(spark, location, "telemetry_messages"),
        _t(spark, location, "machines"),
        target,
        batch_id=0,
        time=time,
    )
    return batches.read_readings(spark, target)


def ingest_messages_batch(spark: SparkSession, location: str) -> DataFrame:
    return _ingest(spark, location, "ingest")


def ingest_messages_event_time(spark: SparkSession, location: str) -> DataFrame:
    return _ingest(spark, location, "event")


def encode_messages(spark: SparkSession, location: str) -> DataFrame:
    return ingest.encode_messages(_t(spark, location, "sensor_data"))


def redelivered_readings(spark: SparkSession, location: str) -> DataFrame:
    return ingest.redelivered_readings(_t(spark, location, "sensor_data"))


# Registry changes ----------------------------------------------------------------------------


def insert_missing_machines(spark: SparkSession, location: str) -> DataFrame:
    return registry.insert_missing_machines(
        _t(spark, location, "machines"), _t(spark, location, "machine_registrations")
    )


def provision_machines(spark: SparkSession, location: str) -> DataFrame:
    specs = _t(spark, location, "provisioning_specs")
    _, zones = registry.get_or_create_zones(specs, _t(spark, location, "localisations"))
    return registry.provision_machines(
        specs,
        _t(spark, location, "machine_types"),
        _t(spark, location, "brands"),
        zones,
        _t(spark, location, "machines"),
    )


def constraint_violations(spark: SparkSession, location: str) -> DataFrame:
    return quality.constraint_violations(
        {name: _t(spark, location, name) for name in quality.PRIMARY_KEYS}
    )


# Result-table jobs ---------------------------------------------------------------------------


def predictive_job(spark: SparkSession, location: str) -> DataFrame:
    stored = jobs.predictive_job(spark, location, fresh_folder(spark, "predictive"))
    return stored if stored is not None else tables.empty_table(spark, "predictive_alerts")


def failure_forecast_job(spark: SparkSession, location: str) -> DataFrame:
    stored = jobs.failure_forecast_job(spark, location, fresh_folder(spark, "forecast"))
    return stored if stored is not None else spark.createDataFrame([], forecast.FORECAST)


def signature_build_job(spark: SparkSession, location: str) -> DataFrame:
    return jobs.signature_build_job(spark, location, fresh_folder(spark, "signatures"))


def similarity_alert_job(spark: SparkSession, location: str) -> DataFrame:
    return jobs.similarity_alert_job(spark, location, fresh_folder(spark, "similarity"))


# Similarity ----------------------------------------------------------------------------------


def reading_signatures(spark: SparkSession, location: str) -> DataFrame:
    return similarity.reading_signatures(_t(spark, location, "sensor_data"))


def match_signatures(spark: SparkSession, location: str) -> DataFrame:
    readings = _t(spark, location, "sensor_data")
    return similarity.match_signatures(readings, similarity.build_signatures(readings))


def approx_match_signatures(spark: SparkSession, location: str) -> DataFrame:
    readings = _t(spark, location, "sensor_data")
    return similarity.approx_match_signatures(readings, similarity.build_signatures(readings))


# Classifier ----------------------------------------------------------------------------------


def training_features(spark: SparkSession, location: str) -> DataFrame:
    return classifier.training_features(
        _t(spark, location, "sensor_data"), _t(spark, location, "machines")
    )


def train_test_split(spark: SparkSession, location: str) -> DataFrame:
    return classifier.split_labels(_t(spark, location, "sensor_data"))


def classifier_accuracy(spark: SparkSession, location: str) -> DataFrame:
    return classifier.classifier_accuracy(
        _t(spark, location, "sensor_data"), _t(spark, location, "machines")
    )


def score_readings(spark: SparkSession, location: str) -> DataFrame:
    return classifier.score_readings(
        _t(spark, location, "sensor_data"), _t(spark, location, "machines")
    )


def prediction_summary(spark: SparkSession, location: str) -> DataFrame:
    return classifier.prediction_summary(
        classifier.stand_in_predictions(_t(spark, location, "sensor_data"))
    )


# Further fleet reports ------------------------------------------------------------------------


def hourly_metric_rollup(spark: SparkSession, location: str) -> DataFrame:
    return monitoring.hourly_metric_rollup(_t(spark, location, "sensor_data"))


def alert_repair_delay(spark: SparkSession, location: str) -> DataFrame:
    return fleet.alert_repair_delay(
        _t(spark, location, "sensor_data"), _t(spark, location, "maintenance_log")
    )


def zone_alert_rates(spark: SparkSession, location: str) -> DataFrame:
    return stats.zone_alert_rates(
        _t(spark, location, "sensor_data"),
        _t(spark, location, "machines"),
        _t(spark, location, "localisations"),
    )


def maintenance_summary(spark: SparkSession, location: str) -> DataFrame:
    return fleet.maintenance_summary(
        _t(spark, location, "machines"),
        _t(spark, location, "maintenance_log"),
        _t(spark, location, "sensor_data"),
    )


def add_configs_by_name(spark: SparkSession, location: str) -> DataFrame:
    """Configurations after the requests that name a known type and brand without one."""
    read = lambda name: read_table(spark, location, name)
    return registry.add_configs_by_name(
        read("machine_configurations"),
        read("config_requests"),
        read("machine_types"),
        read("brands"),
        order="request_id",
    )


def alert_incidents(spark: SparkSession, location: str) -> DataFrame:
    return incidents.alert_incidents(_t(spark, location, "sensor_data"))


def machine_uptime(spark: SparkSession, location: str) -> DataFrame:
    return incidents.machine_uptime(_t(spark, location, "sensor_data"))


def fault_correlations(spark: SparkSession, location: str) -> DataFrame:
    return stats.fault_correlations(_t(spark, location, "sensor_data"))


def threshold_tuning(spark: SparkSession, location: str) -> DataFrame:
    return breaches.threshold_tuning(*_rmc(spark, location))


def top_signature_matches(spark: SparkSession, location: str) -> DataFrame:
    """The five most similar past failures of every reading."""
    readings = _t(spark, location, "sensor_data")
    return similarity.top_matches(readings, similarity.build_signatures(readings), k=5)
