"""Physical plans: filters reach the scan, one data shuffle, no Python in SQL-style jobs."""

import pytest

from fleetscope import catalog
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filter_is_pushed_and_values_shuffle_once(spark):
    plan = _plan(catalog.hourly_metrics(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(timestamp" in plan
    # The dedupe's repartition is the only hash shuffle; the last one sorts the output.
    assert plan.count("hashpartitioning(") == 1


@pytest.mark.parametrize("name", [
    "hourly_metrics", "daily_summary", "cluster_efficiency", "describe_metrics", "box_stats",
    "rolling_features", "time_rolling_features", "point_in_time_join", "detect_drift",
    "ingest_telemetry", "fill_missing", "validate_telemetry",
])
def test_no_python_in_dataframe_jobs(spark, name):
    plan = _plan(getattr(catalog, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plan


def test_reading_columns_are_pruned(spark):
    """cluster_efficiency never reads network; the scan must not either."""
    plan = catalog.cluster_efficiency(spark, data_dir("sf0.001"))._jdf.queryExecution().sparkPlan().toString()
    scan = plan[plan.find("FileScan"):]
    scan_columns = scan[: scan.find("]")]
    assert "cpu_utilization" in scan_columns
    assert "network_utilization" not in scan_columns


def test_all_means_of_a_fill_come_from_one_aggregate(spark):
    filled = catalog.fill_missing(spark, data_dir("sf0.001"))
    filled.collect()
    final = _plan(filled).split("== Initial Plan ==")[0]
    assert final.count("ReusedSubquery") == 2
