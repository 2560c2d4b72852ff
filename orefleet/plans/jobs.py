"""Jobs that read fleet tables, compute, and write result tables.

Each job takes the folder it reads from and the folder it writes to. Writes either replace
one ingest batch as a whole or commit a new version of a store (result tables included, read
back with ``FleetStore(spark, target).read(name)``), so every job can be rerun after a failure
without duplicating anything, and a job that dies mid-write leaves the previous tables readable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orefleet.operators import classifier, forecast, ingest, registry, similarity, stats
from orefleet.sources import batches, tables
from orefleet.sources.store import FleetStore


def ingest_batch(
    messages: DataFrame,
    machines: DataFrame,
    target: str,
    batch_id: int | str,
    time: str = "ingest",
    source: str = "",
) -> None:
    """Decode, validate and store one batch of raw messages.

    Accepted readings go to ``sensor_data`` (laid out by reading date), rejected messages with
    their reason to ``quarantine``. Each message lands in exactly one of the two. Both are published
    together and replace what an earlier run stored for the same ``source`` and ``batch_id``.
    """
    checked = ingest.checked_messages(messages, machines).persist()
    try:
        accepted = ingest.conform(ingest.accepted_only(checked), time)
        rejected = ingest.rejected_only(checked)
        batches.store_batch(accepted, rejected, target, batch_id, source)
    finally:
        checked.unpersist()


def statistics_job(spark: SparkSession, source: str, target: str) -> bool:
    """Alert counts per machine and label, and per-model means, written as result tables.

    Stops without writing when there are no readings. Both tables are replaced together (one
    store commit), never appended. Returns whether the tables were written.
    """
    readings = tables.read_table(spark, source, "sensor_data")
    if readings.limit(1).count() == 0:
        return False
    machines = tables.read_table(spark, source, "machines")
    FleetStore(spark, target).commit(
        {
            "spark_stats_anomalies": stats.anomaly_counts(readings),
            "spark_stats_models": stats.model_stats(readings, machines),
        }
    )
    return True


def seed_fleet(store: FleetStore) -> bool:
    """Run the provisioning specs: create missing zones, register the machines, then backfill
    default configurations for new model pairs over the whole resulting fleet.

    All three tables change in one commit; when nothing would change (for instance on a second
    run) nothing is written. If another writer changes one of them meanwhile, the specs are run again on
    the newer tables. Returns whether a commit was made.
    """
    return store.update(_seeded) is not None


def _seeded(store: FleetStore) -> dict[str, DataFrame]:
    specs = store.read("provisioning_specs")
    types = store.read("machine_types")
    brands = store.read("brands")
    zones = store.read("localisations")
    machines = store.read("machines")
    configs = store.read("machine_configurations")
    resolved, all_zones = registry.get_or_create_zones(specs, zones)
    added = registry.provision_machines(specs, types, brands, all_zones, machines)
    fleet = machines.unionByName(added)
    backfill = registry.backfill_configs(configs, fleet, types)
    if resolved.where("created").isEmpty() and added.isEmpty() and backfill.isEmpty():
        return {}
    return {
        "localisations": all_zones,
        "machines": fleet,
        "machine_configurations": configs.unionByName(backfill),
    }


def predictive_job(spark: SparkSession, source: str, target: str) -> DataFrame | None:
    """Train the anomaly classifier on about 80% of readings, record its held-out accuracy, and
    replace ``predictive_alerts`` with predictions for the 500 newest readings.

    Writes nothing and returns None when there are fewer than 100 readings; otherwise returns the
    stored predictions.
    """
    readings = tables.read_table(spark, source, "sensor_data")
    machines = tables.read_table(spark, source, "machines")
    rows = classifier.training_rows(readings, machines)
    train_set, test_set = classifier.split(rows)
    try:
        classifier.require_readings(readings)
        model = classifier.train(train_set)
    except classifier.TooFewReadings:
        return None
    store = FleetStore(spark, target)
    store.commit(
        {
            "predictive_metrics": classifier.evaluate(model, test_set),
            # The newest readings are picked before their features are joined, so only those
            # rows meet the fleet table and the model.
            "predictive_alerts": classifier.recent_predictions(
                model, classifier.training_rows(classifier.newest(readings), machines)
            ),
        }
    )
    return store.read("predictive_alerts")


def failure_forecast_job(spark: SparkSession, source: str, target: str) -> DataFrame | None:
    """Forecast every machine's alerts for the coming week and test the forecast on the last four.

    Replaces ``failure_forecasts``, and ``forecast_errors`` with the error on each date whose outcome is
    known. Writes nothing and returns None when there are fewer than 100 readings to learn from;
    otherwise returns the stored forecasts.
    """
    readings = tables.read_table(spark, source, "sensor_data")
    machines = tables.read_table(spark, source, "machines")
    try:
        rows = forecast.forecasts(readings, machines).persist()
    except classifier.TooFewReadings:
        return None
    store = FleetStore(spark, target)
    try:
        store.commit({"failure_forecasts": rows, "forecast_errors": forecast.forecast_errors(rows)})
    finally:
        rows.unpersist()
    return store.read("failure_forecasts")


def signature_build_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Replace the stored failure signature set with the earliest alert readings (an empty set
    is still written, as an empty table)."""
    readings = tables.read_table(spark, source, "sensor_data")
    store = FleetStore(spark, target)
    store.commit({"anomaly_signatures": similarity.build_signatures(readings)})
    return store.read("anomaly_signatures")


def similarity_alert_job(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Build the signature set, then raise one alert per reading that closely matches it, and
    replace the ``similarity_alerts`` table."""
    signatures = signature_build_job(spark, source, target)
    readings = tables.read_table(spark, source, "sensor_data")
    alerts = similarity.similarity_alerts(readings, signatures)
    store = FleetStore(spark, target)
    store.commit({"similarity_alerts": alerts})
    return store.read("similarity_alerts")
