"""Runnable jobs: each reads the stored tables under ``root`` and returns a DataFrame.

``root`` is the folder holding one Parquet file per table
(``workload_metrics.parquet``, ``predictions.parquet`` and so on). Every job
is ``job(spark, root, **params)``; parameters default to the library's
defaults. Jobs that also write (ingest, loads, model fits) put their output
under the session's shared checkpoint folder unless given ``out_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from fleetscope import schemas
from fleetscope.functions import columns as functions_columns
from fleetscope.operators import (
    dashboard,
    evaluation,
    features,
    imbalance,
    incidents,
    monitoring,
    profiling,
    reports,
    retrieval,
    summaries,
)
from fleetscope.operators.readings import current_readings, labelled_vectors, scored_readings
from fleetscope.plans import forecasting, jobs, recurrent, training
from fleetscope.session import prepare, work_dir
from fleetscope.sources import ingest
from fleetscope.streaming import scoring as stream_scoring_job
from fleetscope.streaming import telemetry as stream_telemetry
from fleetscope.schemas import METRICS, READING_KEY
from fleetscope.sources.tables import read_table, table_path


def _wm(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "workload_metrics")


def _pred(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "predictions")


# -------------------------------------------------------------- incidents
def high_cpu_incidents(spark, root, **kw):
    return incidents.high_cpu_incidents(_wm(spark, root), _pred(spark, root), **kw)


def advice_outcomes(spark, root, **kw):
    return incidents.advice_outcomes(_wm(spark, root), read_table(spark, root, "recommendations"), **kw)


def cost_anomalies(spark, root, **kw):
    return incidents.cost_anomalies(_wm(spark, root), **kw)


def forecast_coverage(spark, root):
    return incidents.forecast_coverage(_wm(spark, root), _pred(spark, root))


def retraining_check(spark, root, **kw):
    return incidents.retraining_check(_wm(spark, root), _pred(spark, root), **kw)


def usage_percentiles(spark, root, start=None, end=None, out_dir=None):
    """Store a summary per service and hour, then answer the span from the summaries alone."""
    path = f"{out_dir or work_dir(spark, 'usage-summaries')}/summaries"
    summaries.hourly_summaries(_cur(spark, root)).write.mode("overwrite").parquet(path)
    return summaries.usage_percentiles(spark.read.parquet(path), start, end)


# ---------------------------------------------------------------- reports
def hourly_metrics(spark, root, **kw):
    return reports.hourly_metrics(_wm(spark, root), **kw)


def top_consumers(spark, root, **kw):
    return reports.top_consumers(_wm(spark, root), **kw)


def prediction_vs_actual(spark, root, **kw):
    return reports.prediction_vs_actual(_wm(spark, root), _pred(spark, root), **kw)


def cost_opportunities(spark, root, **kw):
    return reports.cost_opportunities(_wm(spark, root), **kw)


def anomalous_hours(spark, root, **kw):
    return reports.anomalous_hours(_wm(spark, root), **kw)


def daily_summary(spark, root, **kw):
    return reports.daily_summary(_wm(spark, root), **kw)


def model_performance_trend(spark, root):
    return reports.model_performance_trend(read_table(spark, root, "model_performance"))


def recommendation_impact(spark, root):
    return reports.recommendation_impact(read_table(spark, root, "recommendations"))


def cluster_efficiency(spark, root, **kw):
    return reports.cluster_efficiency(_wm(spark, root), **kw)


def hourly_aggregates(spark, root, **kw):
    return reports.hourly_aggregates(_wm(spark, root), **kw)


def top_resource_consumers(spark, root, **kw):
    return reports.top_resource_consumers(_wm(spark, root), **kw)


def prediction_accuracy(spark, root, **kw):
    return reports.prediction_accuracy(_wm(spark, root), _pred(spark, root), **kw)


def cost_optimization_potential(spark, root, **kw):
    return reports.cost_optimization_potential(_wm(spark, root), **kw)


def scaling_hours(spark, root, **kw):
    return reports.scaling_hours(_wm(spark, root), **kw)


def model_version_accuracy(spark, root):
    return reports.model_version_accuracy(_wm(spark, root), _pred(spark, root))


# -------------------------------------------------------------- profiling


def describe_metrics(spark, root):
    return profiling.describe_metrics(_wm(spark, root))


def missing_profile(spark, root):
    return profiling.missing_profile(_wm(spark, root))


def histograms(spark, root, **kw):
    return profiling.histograms(_wm(spark, root), **kw)


def box_stats(spark, root):
    return profiling.box_stats(_wm(spark, root))


def correlation_matrix(spark, root):
    return profiling.correlation_matrix(_wm(spark, root))


def seasonal_profile(spark, root):
    return profiling.seasonal_profile(_wm(spark, root))


def class_profile(spark, root):
    return profiling.class_profile(_wm(spark, root))


def scale_event_timing(spark, root):
    return profiling.scale_event_timing(_wm(spark, root))


def service_profile(spark, root, **kw):
    return profiling.service_profile(_wm(spark, root), **kw)


def cluster_profile(spark, root):
    return profiling.cluster_profile(_wm(spark, root))


def dataset_summary(spark, root):
    return profiling.dataset_summary(_wm(spark, root))


# --------------------------------------------------------------- features
def _cur(spark, root):
    return current_readings(_wm(spark, root))


def fill_missing(spark, root):
    cur = _cur(spark, root).select(*READING_KEY, *METRICS)
    return features.fill_missing(cur)


def temporal_features(spark, root):
    cur = _cur(spark, root).select(*READING_KEY)
    return features.temporal_features(cur)


def rolling_features(spark, root, **kw):
    filled = features.fill_missing(_cur(spark, root).select(*READING_KEY, *METRICS))
    out = features.rolling_features(filled, **kw)
    return out.drop(*METRICS)


def interaction_features(spark, root):
    cur = _cur(spark, root).select(*READING_KEY, *METRICS, "cost")
    return features.interaction_features(cur).drop(*METRICS, "cost")


def normalize_features(spark, root, split_at="2024-03-11T00:00:00+00:00"):
    return features.normalize_features(_cur(spark, root), split_at)


def create_sequences(spark, root, **kw):
    return features.create_sequences(_cur(spark, root), **kw)


def build_feature_table(spark, root, out_dir=None):
    """Write the feature table and return it read back."""
    path = f"{out_dir or work_dir(spark, 'feature-table')}/features.parquet"
    table = features.engineer_features(_cur(spark, root))
    table.write.parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def feature_matrix(spark, root, target_col="cpu_utilization", groups=None):
    feats = features.engineer_features(_cur(spark, root))
    return features.feature_matrix(feats, target_col, groups)


# -------------------------------------------------------------- retrieval
def point_in_time_join(spark, root, **kw):
    return retrieval.point_in_time_join(
        read_table(spark, root, "feature_requests"), read_table(spark, root, "service_features"), **kw
    )


def latest_features(spark, root, **kw):
    return retrieval.latest_features(read_table(spark, root, "service_features"), **kw)


def time_rolling_features(spark, root):
    return retrieval.time_rolling_features(_cur(spark, root))


def time_lag_features(spark, root):
    return retrieval.time_lag_features(_cur(spark, root))


def on_demand_features(spark, root):
    cur = _cur(spark, root).select(*READING_KEY, "cpu_utilization", "memory_utilization")
    return retrieval.on_demand_features(cur).drop("cpu_utilization", "memory_utilization")


def cluster_features(spark, root):
    return retrieval.cluster_features(_cur(spark, root))


# ------------------------------------------------------------- evaluation
def _scored(spark, root):
    return scored_readings(_wm(spark, root), _pred(spark, root))


def _flagged(spark, root):
    s = _scored(spark, root).filter(F.col("scale_event").isNotNull() & F.col("predicted_cpu").isNotNull())
    return s.select(
        F.col("scale_event").alias("label"),
        F.when(F.col("predicted_cpu") > 0.8, 1).otherwise(0).alias("prediction"),
        F.col("predicted_cpu").alias("score"),
    )


def regression_metrics(spark, root):
    return evaluation.stored_forecast_errors(_scored(spark, root))


def classification_metrics(spark, root):
    return evaluation.classification_metrics(_flagged(spark, root))


def imbalanced_metrics(spark, root):
    return evaluation.imbalanced_metrics(_flagged(spark, root))


def focal_loss(spark, root, alpha=0.25, gamma=2.0):
    s = _scored(spark, root).filter(F.col("scale_event").isNotNull() & F.col("predicted_cpu").isNotNull())
    return evaluation.focal_loss(s, "predicted_cpu", "scale_event", alpha, gamma)


def random_split(spark, root, test_size=0.2, seed=42):
    return evaluation.random_split(_cur(spark, root), test_size, seed)


def ordered_split(spark, root):
    return evaluation.ordered_split(_cur(spark, root))


def peak_label(spark, root, q=0.75):
    return evaluation.peak_label(_cur(spark, root), q)


# -------------------------------------------------------------- imbalance
def _labelled(spark, root):
    return labelled_vectors(_wm(spark, root))


def class_weights(spark, root):
    return imbalance.class_weights(_labelled(spark, root))


def sample_weights(spark, root):
    return imbalance.sample_weights(_labelled(spark, root)).select(*READING_KEY, "label", "weight")


def smote(spark, root, sampling_strategy=0.5, k=5, seed=42):
    return imbalance.smote(_labelled(spark, root), sampling_strategy=sampling_strategy, k=k, seed=seed)


# ------------------------------------------------------------- monitoring
def _events(spark, root):
    return read_table(spark, root, "monitor_events")


def _month(value):
    return functions_columns.instant(value)


def detect_drift(spark, root, baseline=("2024-01-01", "2024-02-01"), current=("2024-03-01", "2024-04-01"),
                 threshold=0.05):
    wm = _wm(spark, root)
    b = current_readings(wm, since=_month(baseline[0]), until=_month(baseline[1]))
    c = current_readings(wm, since=_month(current[0]), until=_month(current[1]))
    return monitoring.detect_drift(b, c, threshold=threshold)


def model_drift_alerts(spark, root, **kw):
    return monitoring.model_drift_alerts(_events(spark, root), **kw)


def resource_alerts(spark, root, **kw):
    return monitoring.resource_alerts(_events(spark, root), **kw)


def metric_log_summary(spark, root):
    return monitoring.metric_log_summary(_events(spark, root))


def best_run(spark, root, metric="mae", mode="min"):
    return monitoring.best_run(read_table(spark, root, "experiment_runs"), metric, mode)


def compare_runs(spark, root, run_ids=None):
    runs = read_table(spark, root, "experiment_runs")
    if run_ids is None:
        # Default view: the best run of every experiment by MAE, side by side.
        ids = monitoring.best_run(runs, "mae", "min").select("run_id")
        return runs.join(ids, "run_id", "left_semi").select(
            "run_id", F.coalesce("name", "run_id").alias("run_name"), "status", "params", "metrics")
    return monitoring.compare_runs(runs, run_ids)


def latest_model_versions(spark, root, stage="Production"):
    return monitoring.latest_model_versions(read_table(spark, root, "stage_changes"), stage)


def select_best_model(spark, root):
    return monitoring.select_best_model(read_table(spark, root, "model_performance"))


# -------------------------------------------------------------- dashboard
def fleet_kpis(spark, root):
    return dashboard.fleet_kpis(_scored(spark, root))


def actual_vs_predicted_series(spark, root):
    return dashboard.actual_vs_predicted_series(_scored(spark, root))


def cost_by_service(spark, root):
    return dashboard.cost_by_service(_scored(spark, root))


def service_errors(spark, root, service_id=None):
    return dashboard.service_errors(_scored(spark, root), service_id)


def scaling_recommendations(spark, root, by=("service_id",)):
    return dashboard.scaling_recommendations(_scored(spark, root), by)


# ---------------------------------------------------------------- loading
def validate_telemetry(spark, root):
    """Judge the table by the columns that its files have, not by the declared ones."""
    prepare(spark)
    return ingest.validate_telemetry(spark.read.parquet(table_path(root, "workload_metrics")))


def enforce_constraints(spark, root, out_dir=None):
    out = out_dir or work_dir(spark, "checked-recommendations")
    return ingest.store_recommendations(
        read_table(spark, root, "recommendations"), f"{out}/recommendations", f"{out}/quarantine")


def ingest_telemetry(spark, root, out_dir=None):
    out = out_dir or work_dir(spark, "ingest")
    return ingest.store_telemetry(_wm(spark, root), f"{out}/workload_metrics", f"{out}/quarantine")


def upsert_readings(spark, root, out_dir=None):
    """Merge all pending ingest days into the stored table; report the rows that did not stay."""
    out = out_dir or work_dir(spark, "upsert")
    ingest.merge_batches(_wm(spark, root), f"{out}/workload_metrics")
    return ingest.upsert_report(_wm(spark, root))


def compact_readings(spark, root, open_from="2024-03-01T00:00:00+00:00", out_dir=None):
    """Merge all ingest days into the stored table, then rewrite its closed months without superseded rows."""
    out = out_dir or work_dir(spark, "compaction")
    ingest.merge_batches(_wm(spark, root), f"{out}/workload_metrics")
    return ingest.compact_months(spark, f"{out}/workload_metrics", functions_columns.instant(open_from))


def load_predictions(spark, root, out_dir=None):
    kept, rejected = ingest.load_predictions(_pred(spark, root))
    out = out_dir or work_dir(spark, "predictions")
    ingest.write_partitioned(kept, f"{out}/predictions")
    rejected.write.mode("overwrite").parquet(f"{out}/quarantine")
    return ingest.read_partitioned(spark, f"{out}/predictions", schemas.PREDICTIONS).select(*kept.columns)


def export_metric_history(spark, root, out_dir=None):
    out = out_dir or work_dir(spark, "metric-history")
    return ingest.export_metric_history(_events(spark, root), f"{out}/events")


def write_recommendations(spark, root, out_dir=None):
    advice = dashboard.daily_advice(_scored(spark, root))
    out = out_dir or work_dir(spark, "recommendations")
    # A new id for each appended row; the sign bit is cleared.
    row_id = F.xxhash64("service_id", "day", F.current_timestamp()).bitwiseAND(F.lit((1 << 63) - 1))
    stored = advice.select(
        row_id.alias("id"), F.col("day").cast("timestamp").alias("timestamp"), "service_id",
        F.lit("all").alias("cluster_id"), "action_type", "priority", "estimated_cost_savings",
        F.lit(None).cast("double").alias("estimated_improvement"), F.lit(False).alias("executed"),
        F.lit(None).cast("timestamp").alias("execution_timestamp"),
        F.lit(None).cast("double").alias("impact_achieved"), F.current_timestamp().alias("created_at"),
    )
    stored.write.mode("append").parquet(f"{out}/recommendations")
    return advice


# ---------------------------------------------------------------- training
def _tree_report(spark, root, model, out_dir):
    out = out_dir or work_dir(spark, model)
    metrics, _, _ = forecasting.fit_tree_forecaster(_cur(spark, root), model, f"{out}/model")
    return metrics.select("model", "test_rows", "mae", "rmse", "mape")


def fit_boosted_trees(spark, root, out_dir=None):
    return _tree_report(spark, root, "boosted_trees", out_dir)


def fit_random_forest(spark, root, out_dir=None):
    return _tree_report(spark, root, "random_forest", out_dir)


def batch_forecast(spark, root, model_path=None, out_dir=None):
    """Forecast later readings with the model saved at ``model_path``, or with one fitted on earlier readings."""
    out = out_dir or work_dir(spark, "batch-forecast")
    readings = _cur(spark, root)
    if model_path is None:
        model_path = f"{out}/model"
        forecasting.fit_tree_forecaster(readings, "boosted_trees", model_path, measures=list(forecasting.MEASURES))
    return forecasting.batch_forecast(readings, model_path, f"{out}/predictions", f"{out}/rejected_predictions")


def score_saved_models(spark, root, model_path=None, out_dir=None):
    """Add cpu, memory and network forecasts for all later readings to the predictions table.

    They come from the forecaster saved at ``model_path``, or from one fitted on earlier readings first.
    """
    out = out_dir or work_dir(spark, "saved-forecasts")
    readings = _cur(spark, root)
    if model_path is None:
        model_path = f"{out}/model"
        forecasting.fit_tree_forecaster(readings, "boosted_trees", model_path, measures=list(forecasting.MEASURES))
    read_table(spark, root, "predictions").write.mode("append").parquet(f"{out}/predictions")
    return forecasting.add_saved_forecasts(readings, model_path, f"{out}/predictions")


def train_forecaster(spark, root, model_type="boosted_trees", out_dir=None):
    out = out_dir or work_dir(spark, "forecaster")
    report = training.train_forecaster(_cur(spark, root), model_type, f"{out}/model")
    return report.select("model_type", F.col("feature_count").cast("int").alias("feature_count"),
                         "mae", "rmse", "mape")


def fit_imbalanced(spark, root, use_smote=False, use_class_weights=True, out_dir=None):
    out = out_dir or work_dir(spark, "classifier")
    return training.fit_imbalanced(_labelled(spark, root), use_smote, use_class_weights, f"{out}/model")


# --------------------------------------------------------------- streaming
def _stream_source(root):
    return f"{root.rstrip('/')}/workload_metrics.parquet"


def stream_ingest_telemetry(spark, root, out_dir=None):
    out = out_dir or work_dir(spark, "stream-ingest")
    return stream_telemetry.stream_ingest_telemetry(
        spark, _stream_source(root), f"{out}/workload_metrics", f"{out}/quarantine", f"{out}/_checkpoint")


def stream_resource_alerts(spark, root, cpu=0.85, out_dir=None):
    out = out_dir or work_dir(spark, "stream-alerts")
    return stream_telemetry.stream_resource_alerts(
        spark, _stream_source(root), out, f"{out}/_checkpoint", cpu=cpu)


def stream_cluster_features(spark, root, out_dir=None):
    out = out_dir or work_dir(spark, "stream-cluster")
    return stream_telemetry.stream_cluster_features(spark, _stream_source(root), out, f"{out}/_checkpoint")


def stream_scoring(spark, root, split_at=forecasting.SPLIT_AT, out_dir=None):
    """Fit on readings before ``split_at``, seed the history with them, then stream the rest."""
    out = out_dir or work_dir(spark, "stream-scoring")
    wm = _wm(spark, root)
    forecasting.fit_tree_forecaster(current_readings(wm), "boosted_trees", f"{out}/model", split_at)
    earlier, _ = ingest.split_readings(wm.filter(F.col("timestamp") < functions_columns.instant(split_at)))
    ingest.merge_into(earlier, f"{out}/history", F.lit("earlier"))
    return stream_scoring_job.stream_scoring(
        spark, _stream_source(root), f"{out}/model", f"{out}/history", out, f"{out}/_checkpoint",
        since=functions_columns.to_utc(split_at))


# ---------------------------------------------------------------- sequence
def _pairs(spark, root, split_at):
    cut = functions_columns.instant(split_at)
    seq = features.create_sequences(_cur(spark, root))
    return seq.filter(F.col("timestamp") < cut), seq.filter(F.col("timestamp") >= cut)


def fit_sequence_model(spark, root, cells=("lstm", "gru"), split_at=forecasting.SPLIT_AT, out_dir=None,
                       **settings):
    """LSTM and GRU one-step forecasters on 24-reading cpu sequences; one report row per cell."""
    out = out_dir or work_dir(spark, "sequence")
    earlier, _ = _pairs(spark, root, split_at)
    pairs = recurrent.split_pairs(earlier)
    rows, configs = [], [recurrent.RNNConfig(cell=cell, **settings) for cell in cells]
    for cfg, (w, report) in zip(configs, recurrent.fit_side_by_side(pairs, configs)):
        recurrent.save_weights(spark, w, cfg, f"{out}/{cfg.cell}")
        rows.append((report["cell"], report["train_loss"], report["val_loss"], int(report["epochs_trained"])))
    return spark.createDataFrame(rows, "cell string, train_loss double, val_loss double, epochs_trained int")


def score_sequences(spark, root, cell="lstm", split_at=forecasting.SPLIT_AT, out_dir=None, **settings):
    """Fit on sequences before ``split_at``, reload the saved model and score the later ones."""
    out = out_dir or work_dir(spark, "sequence-scoring")
    earlier, later = _pairs(spark, root, split_at)
    cfg = recurrent.RNNConfig(cell=cell, **settings)
    w, _ = recurrent.fit_recurrent(recurrent.split_pairs(earlier), cfg)
    recurrent.save_weights(spark, w, cfg, f"{out}/{cell}")
    w, cfg = recurrent.load_weights(spark, f"{out}/{cell}")
    return recurrent.score(later, w, cfg)


# --------------------------------------------------------------------- jobs
def feature_set(spark, root, name="training"):
    return jobs.feature_set(read_table(spark, root, "feature_requests"),
                            read_table(spark, root, "service_features"), _cur(spark, root), name)


def training_run(spark, root, out_dir=None, tabular_params=None, sequence_settings=None, require_valid=False):
    """The scheduled run with the default settings of every model.

    Gaps are filled before training, so a table that fails validation for its
    nulls is still used and the report says so; ``require_valid`` stops instead.
    """
    out = out_dir or work_dir(spark, "training-run")
    return jobs.training_run(spark, _wm(spark, root), out, tabular_params=tabular_params,
                             sequence_settings=sequence_settings, require_valid=require_valid)


def evaluate_saved_models(spark, root, out_dir=None, **settings):
    """Fit and save four cpu forecasters on earlier readings, then add their results on later ones to the evaluations."""
    out = out_dir or work_dir(spark, "saved-evaluations")
    readings = _cur(spark, root).checkpoint(eager=True)
    jobs.fit_cpu_forecasters(readings, f"{out}/models", **settings)
    read_table(spark, root, "model_performance").write.mode("append").parquet(f"{out}/model_performance")
    return jobs.evaluate_saved_models(readings, f"{out}/models", f"{out}/model_performance")


def late_arrivals(spark, root, late_after_seconds=3600):
    return reports.late_arrivals(_wm(spark, root), late_after_seconds)
