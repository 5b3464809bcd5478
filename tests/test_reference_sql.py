"""Every query with a reference statement returns the same rows as DuckDB does."""

import pytest

from fleetscope import catalog
from tests.conftest import data_dir
from tests.oracle import compare, reference_statements

STATEMENTS = reference_statements()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_reference(spark, name):
    root = data_dir("sf0.01")
    problems = compare(getattr(catalog, name)(spark, root), root, STATEMENTS[name])
    assert not problems, problems


ODD = ["hourly_metrics", "daily_summary", "cost_opportunities", "cost_optimization_potential", "fill_missing", "rolling_features", "ingest_telemetry",
       "upsert_readings", "dataset_summary", "missing_profile", "box_stats", "point_in_time_join",
       "metric_log_summary", "model_drift_alerts", "time_lag_features", "time_rolling_features", "stream_cluster_features",
       "detect_drift", "classification_metrics", "enforce_constraints", "histograms", "high_cpu_incidents", "advice_outcomes",
       "cost_anomalies", "forecast_coverage", "retraining_check", "compact_readings"]


@pytest.mark.parametrize("name", ODD)
def test_matches_reference_on_odd_rows(spark, name):
    """The small copy with nulls, repeated rows and repeated keys."""
    root = data_dir("odd")
    problems = compare(getattr(catalog, name)(spark, root), root, STATEMENTS[name])
    assert not problems, problems
