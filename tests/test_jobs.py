"""Splits, drift, loading, streaming restarts and forecaster quality."""

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from fleetscope import catalog
from fleetscope.operators.readings import current_readings
from fleetscope.sources.tables import read_table
from tests.conftest import data_dir


def _by_ingest_day(spark, root, out):
    raw = read_table(spark, root, "workload_metrics")
    raw.withColumn("day", F.to_date("ingested_at")).write.partitionBy("day").parquet(out)
    days = sorted(os.listdir(out))
    return [d for d in days if d.startswith("day=")]


def test_valid_advice_is_stored_and_the_rest_quarantined(spark, scratch):
    root = data_dir("sf0.01")
    report = catalog.enforce_constraints(spark, root, out_dir=scratch)
    stored, held = (spark.read.parquet(f"{scratch}/{t}") for t in ("recommendations", "quarantine"))
    valid = report.where("size(violations) = 0")
    assert sorted(map(str, valid.select("id").collect())) == sorted(map(str, stored.select("id").collect()))
    assert held.count() == report.count() - valid.count() and held.where("size(violations) = 0").isEmpty()
    assert stored.where("priority IS NULL OR executed IS NULL").isEmpty()


def test_batch_forecast_beats_repeating_last_value(spark, scratch):
    root = data_dir("sf0.01")
    cur = current_readings(read_table(spark, root, "workload_metrics"))
    out = catalog.batch_forecast(spark, root, out_dir=scratch)
    cut = dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc)
    assert out.filter(F.col("timestamp") < F.lit(cut)).count() == 0
    assert out.filter((F.col("predicted_cpu") < 0) | (F.col("predicted_cpu") > 1)).count() == 0
    w = Window.partitionBy("service_id", "cluster_id").orderBy("timestamp").rowsBetween(
        Window.unboundedPreceding, -1)
    train_mean = cur.filter(F.col("timestamp") < F.lit(cut)).agg(F.avg("cpu_utilization")).first()[0]
    naive = cur.withColumn("prev", F.coalesce(F.last("cpu_utilization", True).over(w), F.lit(train_mean)))
    cond = [out["timestamp"] == naive["timestamp"], out["service_id"] == naive["service_id"],
            out["cluster_id"].eqNullSafe(naive["cluster_id"])]
    j = out.join(naive, cond)
    mae, base = j.agg(F.avg(F.abs(F.col("cpu_utilization") - F.col("predicted_cpu"))),
                      F.avg(F.abs(F.col("cpu_utilization") - F.col("prev")))).first()
    assert j.count() == out.count()
    assert mae <= 0.9 * base


def test_saved_models_forecast_every_storable_reading(spark, scratch):
    root = data_dir("sf0.01")
    cut = F.lit(dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc))
    key = ["timestamp", "service_id", "cluster_id"]
    added = catalog.score_saved_models(spark, root, out_dir=scratch).cache()
    cur = current_readings(read_table(spark, root, "workload_metrics"))
    want = cur.filter((F.col("timestamp") >= cut) & F.col("cluster_id").isNotNull()
                      & (F.length("service_id") <= 50) & (F.length("cluster_id") <= 50))
    assert added.select(*key).exceptAll(want.select(*key)).isEmpty() and want.select(*key).exceptAll(added.select(*key)).isEmpty()
    assert added.filter("NOT (predicted_cpu BETWEEN 0 AND 1 AND predicted_memory BETWEEN 0 AND 1 AND predicted_network BETWEEN 0 AND 100)").isEmpty()
    before = read_table(spark, root, "predictions")
    stored = spark.read.parquet(f"{scratch}/predictions")
    assert stored.count() == before.count() + added.count() and added.join(before, "id").isEmpty()
    assert added.select("id").distinct().count() == added.count()
    w = Window.partitionBy("service_id", "cluster_id").orderBy("timestamp").rowsBetween(Window.unboundedPreceding, -1)
    for measure in ("cpu", "memory", "network"):
        actual = f"{measure}_utilization"
        mean = cur.filter(F.col("timestamp") < cut).agg(F.avg(actual)).first()[0]
        naive = cur.withColumn("prev", F.coalesce(F.last(actual, True).over(w), F.lit(mean)))
        mae, base = added.join(naive, key).agg(F.avg(F.abs(F.col(actual) - F.col(f"predicted_{measure}"))),
                                               F.avg(F.abs(F.col(actual) - F.col("prev")))).first()
        assert mae <= 0.9 * base, measure
    columns = [*key, "predicted_cpu", "predicted_memory", "predicted_network"]
    again = catalog.score_saved_models(spark, root, model_path=f"{scratch}/model", out_dir=f"{scratch}/again")
    assert again.select(*columns).exceptAll(added.select(*columns)).isEmpty()


@pytest.mark.parametrize("use_smote", [False, True])
def test_weighted_classifier_quality(spark, scratch, use_smote):
    r = catalog.fit_imbalanced(spark, data_dir("sf0.01"), use_smote=use_smote, out_dir=scratch).first()
    assert r["balanced_accuracy"] >= 0.8


def test_gate_fails_without_a_required_column(spark, scratch):
    spark.range(3).selectExpr("timestamp_seconds(id) AS timestamp", "'a' AS service_id").write.parquet(
        f"{scratch}/workload_metrics.parquet")
    rules = {r.rule: r for r in catalog.validate_telemetry(spark, scratch).collect()}
    assert not rules["required_columns"].passed and rules["required_columns"].observed == 2
    assert not rules["overall"].passed
