"""Monitoring and statistics queries against SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from orefleet.operators import breaches, fleet, incidents, monitoring, similarity, stats
from orefleet.plans import queries
from tests.oracle import assert_same

CASES = [
    ("latest_readings", monitoring.LATEST_READINGS_SQL),
    ("machine_stats", monitoring.MACHINE_STATS_SQL),
    ("recent_alerts", monitoring.RECENT_ALERTS_SQL),
    ("ingest_summary", monitoring.INGEST_SUMMARY_SQL),
    ("alert_count_window", monitoring.ALERT_COUNT_WINDOW_SQL),
    ("machine_availability", monitoring.MACHINE_AVAILABILITY_SQL),
    ("fleet_overview", monitoring.FLEET_OVERVIEW_SQL),
    ("metric_series", monitoring.METRIC_SERIES_SQL),
    ("active_alerts", monitoring.ACTIVE_ALERTS_SQL),
    ("top_anomalies", stats.TOP_ANOMALIES_SQL),
    ("model_stats", stats.MODEL_STATS_SQL),
    ("model_report", stats.MODEL_REPORT_SQL),
    ("lookup_lists", fleet.LOOKUP_LISTS_SQL),
    ("machine_page", fleet.MACHINE_PAGE_SQL),
    ("page_info", fleet.PAGE_INFO_SQL),
    ("config_catalog", fleet.CONFIG_CATALOG_SQL),
    ("machine_roster", fleet.MACHINE_ROSTER_SQL),
    ("recent_maintenance", fleet.RECENT_MAINTENANCE_SQL),
    ("threshold_breaches", breaches.THRESHOLD_BREACHES_SQL),
    ("breach_counts_by_model", breaches.BREACH_COUNTS_BY_MODEL_SQL),
    ("label_breach_agreement", breaches.LABEL_BREACH_AGREEMENT_SQL),
    ("machine_health_snapshot", breaches.MACHINE_HEALTH_SNAPSHOT_SQL),
    ("hourly_metric_rollup", monitoring.HOURLY_METRIC_ROLLUP_SQL),
    ("maintenance_summary", fleet.MAINTENANCE_SUMMARY_SQL),
    ("alert_repair_delay", fleet.ALERT_REPAIR_DELAY_SQL),
    ("zone_alert_rates", stats.ZONE_ALERT_RATES_SQL),
    ("alert_incidents", incidents.ALERT_INCIDENTS_SQL),
    ("machine_uptime", incidents.MACHINE_UPTIME_SQL),
    ("fault_correlations", stats.FAULT_CORRELATIONS_SQL),
    ("threshold_tuning", breaches.THRESHOLD_TUNING_SQL),
    ("top_signature_matches", similarity.TOP_MATCHES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium, name, sql):
    assert_same(getattr(queries, name)(spark, medium), sql, medium)
