"""Physical plans keep the properties the operators are written for: filters and column pruning
reach the Parquet scan, aggregations are partial before their shuffle, per-machine top-k is
limited before its shuffle, and no query runs row-at-a-time Python or an unplanned Cartesian
product."""

from __future__ import annotations

import contextlib
import io

import pytest

from orefleet.plans import queries

READ_ONLY = [
    "latest_readings", "machine_stats", "recent_alerts", "machine_detail", "ingest_summary",
    "alert_count_window", "machine_availability", "fleet_overview", "metric_series",
    "active_alerts", "top_anomalies", "model_stats", "model_report", "lookup_lists",
    "machine_page", "page_info", "config_catalog", "machine_roster", "recent_maintenance",
    "threshold_breaches", "breach_counts_by_model", "label_breach_agreement",
    "machine_health_snapshot", "decode_messages", "validate_messages", "encode_messages",
    "redelivered_readings", "insert_missing_machines", "constraint_violations",
    "reading_signatures", "match_signatures", "approx_match_signatures", "training_features",
    "train_test_split", "prediction_summary", "hourly_metric_rollup", "maintenance_summary",
    "alert_repair_delay", "provision_machines", "zone_alert_rates",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_row_python_and_no_cartesian(spark, small, name):
    plan = _plan(getattr(queries, name)(spark, small))
    assert "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_time_range_reaches_the_scan(spark, small):
    text = _formatted(queries.metric_series(spark, small))
    pushed = next(line for line in text.splitlines() if line.startswith("PushedFilters"))
    assert "GreaterThanOrEqual(timestamp," in pushed and "LessThanOrEqual(timestamp," in pushed
    schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    assert "oil_temp_c" in schema and "ambient_temp" not in schema and "alert_label" not in schema


def test_per_machine_aggregation_is_partial_before_the_shuffle(spark, small):
    plan = _plan(queries.model_stats(spark, small))
    lines = plan.splitlines()
    shuffle = max(i for i, line in enumerate(lines) if "Exchange hashpartitioning(machine_id" in line)
    assert any("partial_sum(oil_temp_c" in line for line in lines[shuffle:])


def test_recent_alerts_limit_before_the_shuffle(spark, small):
    plan = _plan(queries.recent_alerts(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_similarity_scores_in_arrow_batches_without_pairs(spark, small):
    plan = _plan(queries.match_signatures(spark, small))
    assert "MapInPandas" in plan
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
