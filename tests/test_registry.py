"""Registry merges against DuckDB SQL, request validation rules, and rerun safety of jobs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orefleet.operators import quality, registry
from orefleet.plans import jobs, queries
from orefleet.session import fresh_folder
from orefleet.sources import batches, tables
from orefleet.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    ("insert_missing_machines", registry.INSERT_MISSING_MACHINES_SQL),
    ("constraint_violations", quality.CONSTRAINT_VIOLATIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium, name, sql):
    assert_same(getattr(queries, name)(spark, medium), sql, medium)


def test_add_brands_rules(spark):
    brands = spark.createDataFrame(
        [(1, "Valtor", "Finlande", None), (4, "Altamyn", None, None)],
        "brand_id int, name string, country string, support_contact string",
    )
    requests = spark.createDataFrame(
        [
            (1, "Nova", "X" * 51, None),
            (2, "Nova", None, None),
            (3, "Nova", None, None),
            (4, "", None, None),
            (5, "   ", None, None),
            (6, None, None, None),
            (7, "valtor", None, None),
            (8, "Valtor", None, None),
            (9, "N" * 101, None, None),
        ],
        "request_id int, name string, country string, support_contact string",
    )
    table, rejected = registry.add_brands(brands, requests)
    got = {r.name: r.brand_id for r in table.collect()}
    assert got == {"Valtor": 1, "Altamyn": 4, "Nova": 5, "   ": 6, "valtor": 7}
    assert {r.request_id for r in rejected.collect()} == {1, 3, 4, 6, 8, 9}


def test_provision_numbering_and_skips(spark):
    types = spark.createDataFrame([(5, "Camion")], "type_id int, name string")
    brands = spark.createDataFrame(
        [(1, "Norvik"), (2, "Nordic"), (3, "Kestrel")], "brand_id int, name string"
    )
    zones = spark.createDataFrame(
        [(3, "Niveau -150", -150)], "localisation_id int, name string, elevation_base int"
    )
    machines = spark.createDataFrame([("NOR-TRK-002",)], "machine_id string")
    specs = spark.createDataFrame(
        [
            (1, "Camion", None, ["Kestrel"], "TRK", 3, "Niveau -150", None),
            (2, "Camion", "Inconnue", [], "TRK", 2, "Niveau -150", None),
        ],
        "spec_id int, type_name string, brand_name string, excluded_brands array<string>, "
        "code string, machine_count int, zone_name string, date_achat date",
    )
    added = registry.provision_machines(specs, types, brands, zones, machines).collect()
    ids = sorted(r.machine_id for r in added)
    # Norvik and Nordic share the prefix NOR: Norvik (brand 1) comes first, 002 is taken.
    assert ids == ["NOR-TRK-001", "NOR-TRK-003"]
    assert {r.brand_id for r in added} == {1}
    assert all(r.niveau_elevation_machine == -150 and r.status == "Actif" for r in added)


def test_record_maintenance_rejects_without_changes(spark):
    machines = spark.createDataFrame(
        [("M1", "Panne"), ("M2", "Maintenance")], "machine_id string, status string"
    )
    log = spark.createDataFrame(
        [], "log_id long, machine_id string, date_intervention date"
    )
    new = spark.createDataFrame(
        [(1, "M1", "2026-01-01"), (2, "M9", "2026-01-02"), (3, "M2", None), (4, None, "2026-01-03")],
        "log_id long, machine_id string, date_intervention string",
    ).withColumn("date_intervention", F.to_date("date_intervention"))
    out_log, out_machines, rejected = registry.record_maintenance(log, machines, new)
    assert {r.machine_id: r.status for r in out_machines.collect()} == {
        "M1": "Actif",
        "M2": "Maintenance",
    }
    assert sorted(r.log_id for r in out_log.collect()) == [1, 4]
    assert {r.log_id: r.reason for r in rejected.collect()} == {
        2: "unknown_machine",
        3: "missing_date",
    }


def test_ingest_batch_rerun_adds_nothing(spark, small):
    target = fresh_folder(spark, "ingest-test")
    messages = tables.read_table(spark, small, "telemetry_messages")
    machines = tables.read_table(spark, small, "machines")
    jobs.ingest_batch(messages, machines, target, batch_id=7)
    first = batches.read_readings(spark, target).count()
    bad = batches.read_quarantine(spark, target).count()
    assert first + bad == messages.count()
    jobs.ingest_batch(messages, machines, target, batch_id=7)
    assert batches.read_readings(spark, target).count() == first
    assert batches.read_quarantine(spark, target).count() == bad


def test_init_tables_creates_typed_store_once(spark):
    from orefleet.sources.setup import FLEET_TABLES, init_tables

    root = fresh_folder(spark, "init-test")
    store = init_tables(spark, root)
    assert all(store.version_of(t) == 1 for t in FLEET_TABLES)
    types = {r.name: r.type_id for r in store.read("machine_types").collect()}
    assert types == {"Broyeur": 1, "Foreuse": 2, "Pompe": 3, "Excavatrice": 4, "Camion": 5}
    zones = {r.name: (r.localisation_id, r.elevation_base)
             for r in store.read("localisations").collect()}
    assert zones["Niveau -800"] == (5, -800) and len(zones) == 5
    assert store.read("sensor_data").schema == tables.empty_table(spark, "sensor_data").schema
    again = init_tables(spark, root)
    assert all(again.version_of(t) == 1 for t in FLEET_TABLES)


def test_generic_merges(spark):
    table = spark.createDataFrame([(1, "a", "x")], "id int, name string, note string")
    new = spark.createDataFrame(
        [(None, "b", "y"), (None, "a", "z"), (None, "b", "w"), (None, None, "n1"), (None, None, "n2")],
        "id int, name string, note string",
    )
    merged = registry.insert_missing(table, new, ["name"], order=["note"])
    got = sorted((r.name, r.note) for r in merged.collect() if r.name is not None)
    assert got == [("a", "x"), ("b", "w")]
    assert merged.filter("name IS NULL").count() == 2
    resolved, grown = registry.get_or_create(table, new, "name", "id")
    assert {(r.name, r.id, r.created) for r in resolved.collect()} == {
        ("a", 1, False), ("b", 2, True)}
    assert grown.count() == 2


def test_insert_missing_keeps_rows_without_an_order_value(spark):
    table = spark.createDataFrame([("a", 1)], "name string, note int")
    new = spark.createDataFrame([("b", None), ("c", 5), ("c", 2), ("a", 0)], "name string, note int")
    merged = registry.insert_missing(table, new, ["name"], order=["note"])
    assert sorted(map(tuple, merged.collect())) == [("a", 1), ("b", None), ("c", 2)]


def test_first_configuration_request_of_a_pair_wins(spark, medium):
    types = spark.createDataFrame([(1, "T")], "type_id int, name string")
    brands = spark.createDataFrame([(1, "B"), (2, "C")], "brand_id int, name string")
    configs = read_table(spark, medium, "machine_configurations").limit(0)
    rows = [(3, "T", "B", 30), (1, "T", "B", 10), (2, "T", "B", 20), (4, "t", "B", 1), (5, "T", "C ", 1)]
    requests = spark.createDataFrame(
        rows, "request_id long, type_name string, brand_name string, temp_threshold_max int"
    )
    found = registry.add_configs_by_name(configs, requests, types, brands, order="request_id")
    assert [(r.type_id, r.brand_id, int(r.temp_threshold_max)) for r in found.collect()] == [(1, 1, 10)]
