"""Round trips, feature assembly, recurrent gradients and held-out accuracy."""

import datetime as dt
import json
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetscope import catalog
from fleetscope.operators import features, profiling
from fleetscope.operators.readings import current_readings
from fleetscope.sources.tables import read_table
from tests.conftest import data_dir


def test_feature_matrix_vectors(spark):
    cur = current_readings(read_table(spark, data_dir("sf0.001"), "workload_metrics"))
    feats = features.engineer_features(cur)
    m = features.feature_matrix(feats)
    row = m.first()
    assert row["features"].size == 126
    lag_only = features.feature_matrix(feats, groups=["lag"]).first()
    assert lag_only["features"].size == 72
    with pytest.raises(ValueError):
        features.feature_matrix(feats, groups=["bogus"])


def test_feature_set_keeps_every_request(spark):
    root = data_dir("sf0.01")
    n = read_table(spark, root, "feature_requests").count()
    for name in ("training", "inference", "realtime"):
        fs = catalog.feature_set(spark, root, name)
        assert fs.count() == n
    assert "od_efficiency_score" in catalog.feature_set(spark, root, "inference").columns
    assert "cpu_mean_6h" not in catalog.feature_set(spark, root, "realtime").columns
    with pytest.raises(ValueError):
        catalog.feature_set(spark, root, "nightly")


def test_feature_set_prepares_readings_once(spark):
    fs = catalog.feature_set(spark, data_dir("sf0.001"))
    # the rank by which corrected readings replace earlier ones
    assert "_fs_rank" not in fs._jdf.queryExecution().optimizedPlan().toString()


def test_stream_scoring_forecasts_later_readings(spark, scratch):
    root = data_dir("sf0.001")
    out = catalog.stream_scoring(spark, root, out_dir=scratch)
    cut = catalog.forecasting.SPLIT_AT
    assert out.filter(F.col("timestamp") < F.lit(cut)).count() == 0
    assert out.filter((F.col("predicted_cpu") < 0) | (F.col("predicted_cpu") > 1)).count() == 0
    later = read_table(spark, root, "workload_metrics").dropna(subset=["timestamp", "service_id"]).filter(F.col("timestamp") >= F.lit(cut)).select(
        "timestamp", "service_id", "cluster_id").distinct()
    assert out.count() == later.count()
    advice = spark.read.parquet(f"{scratch}/advice")
    assert set(r["action"] for r in advice.collect()) <= {"SCALE UP", "SCALE DOWN"}


def test_csv_round_trip_and_parameterised_sql(spark, scratch):
    from fleetscope.sources import io

    root = data_dir("sf0.001")
    raw = read_table(spark, root, "workload_metrics")
    io.write_csv(raw, f"{scratch}/wm_csv")
    back = io.read_csv(spark, f"{scratch}/wm_csv", "workload_metrics")
    # NaN survives as NaN, nulls as nulls, timestamps to the microsecond.
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
    n = io.write_table(raw, f"{scratch}/wm_table", "replace", partition_by_month=True)
    assert n == raw.count()
    with pytest.raises(Exception):
        io.write_table(raw, f"{scratch}/wm_table", "fail")
    q = io.run_sql(spark, root, "SELECT count(*) AS n FROM workload_metrics WHERE service_id = :sid",
                   {"sid": "service-00001"})
    assert q.first()["n"] == raw.filter(F.col("service_id") == "service-00001").count()


def test_training_run_records_all_models_on_the_same_rows(spark, scratch):
    root = data_dir("sf0.001")
    with pytest.raises(ValueError, match="null_cells"):
        catalog.training_run(spark, root, require_valid=True)
    report = catalog.training_run(spark, root, scratch, {"maxDepth": 3}, {"hidden": 8, "epochs": 2}).first()
    evaluations = read_table(spark, scratch, "model_performance").collect()
    assert {r["model_name"] for r in evaluations} == {"xgboost", "random_forest", "lstm", "gru"}
    assert len({r["data_size"] for r in evaluations}) == 1 and len({r["id"] for r in evaluations}) == 4
    best = {r["family"]: r["model_name"] for r in catalog.select_best_model(spark, scratch).collect()}
    assert best["overall"] == report["best_model"] and not report["validation_passed"]
    assert report["feature_rows"] == spark.read.parquet(f"{scratch}/features").count()


def test_columns_without_values_are_described(spark):
    raw = read_table(spark, data_dir("sf0.001"), "workload_metrics").withColumn("cost", F.lit(None).cast("double"))
    rows = {r["column"]: r for r in profiling.describe_metrics(raw).collect()}
    assert len(rows) == 5 and rows["cost"]["count"] == 0 and rows["cost"]["p50"] is None
