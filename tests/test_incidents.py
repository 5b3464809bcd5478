"""Incidents over several hours, overlapping windows of advice, and percentiles from summaries. Rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetscope import catalog
from fleetscope.operators import incidents, summaries
from fleetscope.operators.readings import current_readings
from fleetscope.schemas import WORKLOAD_METRICS
from fleetscope.sources.tables import read_table
from tests.conftest import data_dir

START = dt.datetime(2024, 1, 8, 9, 30)


def readings(spark, rows):
    """Telemetry of one series from (minutes after START, cpu, cost)."""
    made = [{"reading_id": i, "timestamp": START + dt.timedelta(minutes=m), "service_id": "s", "cluster_id": "c", "cpu_utilization": cpu,
             "cost": cost, "ingested_at": START} for i, (m, cpu, cost) in enumerate(rows)]
    return spark.createDataFrame([[r.get(f.name) for f in WORKLOAD_METRICS.fields] for r in made], WORKLOAD_METRICS)


def test_an_incident_runs_on_over_quiet_hours(spark):
    raw = readings(spark, [(0, 0.2, 1.0), (10, 0.9, 1.0), (20, 0.95, 2.0), (200, 0.9, None), (210, None, 9.0), (330, 0.99, 4.0), (400, 0.1, 1.0), (410, 0.9, 1.0)])
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    forecasts = [(at(330), "s", "c", 0.9, at(5)), (at(410), "s", "c", 0.9, at(410))]
    predictions = spark.createDataFrame(forecasts, "timestamp timestamp, service_id string, cluster_id string, predicted_cpu double, created_at timestamp")
    found = sorted(tuple(r)[2:9] for r in incidents.high_cpu_incidents(raw, predictions).collect())
    assert found == [(at(10), at(330), at(400), 4, 0.99, 7.0, True), (at(410), at(410), None, 1, 0.9, 1.0, False)]


def test_advice_close_in_time_shares_readings(spark):
    hours = range(-30, 30)
    raw = readings(spark, [(60 * h, 0.5 + h / 100, None if h == 3 else float(h)) for h in hours])
    executed = [(1, 0), (2, 2), (3, 500)]
    advice = spark.createDataFrame(
        [(i, "SCALE UP", "s", "c", True, START + dt.timedelta(hours=h)) for i, h in executed],
        "id long, action_type string, service_id string, cluster_id string, executed boolean, execution_timestamp timestamp")
    found = {r["id"]: r for r in incidents.advice_outcomes(raw, advice).collect()}
    for i, at in executed:
        for side, first in (("before", at - 24), ("after", at)):
            own = [h for h in hours if first <= h < first + 24]
            costs = [h for h in own if h != 3]
            assert found[i][f"readings_{side}"] == len(own)
            assert found[i][f"avg_cpu_{side}"] == (pytest.approx(sum(0.5 + h / 100 for h in own) / len(own)) if own else None)
            assert found[i][f"avg_cost_{side}"] == (pytest.approx(sum(costs) / len(costs)) if costs else None)


@pytest.mark.parametrize("span", [(None, None), ("2024-01-10 05:00:00", "2024-02-20 17:00:00"), ("2024-03-01", "2024-03-01 01:00:00")])
def test_percentiles_of_any_span_are_within_a_hundredth(spark, span):
    root = data_dir("sf0.01")
    found = {r["service_id"]: r for r in catalog.usage_percentiles(spark, root, *span).collect()}
    cur = current_readings(read_table(spark, root, "workload_metrics"))
    for bound, keep in zip(span, (F.col("timestamp") >= F.lit(span[0]), F.col("timestamp") < F.lit(span[1]))):
        cur = cur.filter(keep) if bound else cur
    values = {r["service_id"]: r for r in cur.groupBy("service_id").agg(*[F.collect_list(c).alias(m) for m, c in summaries.SUMMARISED.items()]).collect()}
    assert set(found) == set(values)
    for service, own in values.items():
        for measure in summaries.SUMMARISED:
            n = len(own[measure])
            assert found[service][f"{measure}_readings"] == n
            for p in summaries.PERCENTILES:
                result = found[service][f"p{round(100 * p)}_{measure}"]
                assert (result is None) == (n == 0)
                if n:
                    assert sum(v < result for v in own[measure]) <= (p + 0.01) * n
                    assert sum(v <= result for v in own[measure]) >= (p - 0.01) * n


def test_spans_are_whole_hours(spark):
    with pytest.raises(ValueError):
        summaries.usage_percentiles(spark.range(0), "2024-01-01 00:30:00")
