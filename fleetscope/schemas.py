"""Declared schemas of the stored tables.

Readers never infer a schema: raw files are read with these types so a change
upstream fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

TS = T.TimestampType()
D = T.DoubleType()
S = T.StringType()


def _schema(*fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WORKLOAD_METRICS = _schema(
    ("reading_id", T.LongType()),
    ("timestamp", TS),
    ("service_id", S),
    ("cluster_id", S),
    ("cpu_utilization", D),
    ("memory_utilization", D),
    ("network_utilization", D),
    ("cost", D),
    ("scale_event", T.IntegerType()),
    ("ingested_at", TS),
)

PREDICTIONS = _schema(
    ("id", T.LongType()),
    ("timestamp", TS),
    ("service_id", S),
    ("cluster_id", S),
    ("predicted_cpu", D),
    ("predicted_memory", D),
    ("predicted_network", D),
    ("recommended_action", S),
    ("confidence", D),
    ("model_version", S),
    ("created_at", TS),
)

RECOMMENDATIONS = _schema(
    ("id", T.LongType()),
    ("timestamp", TS),
    ("service_id", S),
    ("cluster_id", S),
    ("action_type", S),
    ("priority", T.IntegerType()),
    ("estimated_cost_savings", D),
    ("estimated_improvement", D),
    ("executed", T.BooleanType()),
    ("execution_timestamp", TS),
    ("impact_achieved", D),
    ("created_at", TS),
)

MODEL_PERFORMANCE = _schema(
    ("id", T.LongType()),
    ("model_name", S),
    ("model_version", S),
    ("evaluation_date", TS),
    ("mae", D),
    ("rmse", D),
    ("mape", D),
    ("f1_score", D),
    ("auc_roc", D),
    ("training_time_seconds", D),
    ("data_size", T.IntegerType()),
    ("created_at", TS),
)

SERVICE_FEATURES = _schema(
    ("service_id", S),
    ("event_timestamp", TS),
    ("created_timestamp", TS),
    ("cpu_utilization", D),
    ("memory_utilization", D),
    ("network_io_mbps", D),
    ("disk_io_mbps", D),
    ("request_latency_ms", D),
    ("error_rate", D),
)

FEATURE_REQUESTS = _schema(
    ("request_id", T.LongType()),
    ("service_id", S),
    ("cluster_id", S),
    ("event_timestamp", TS),
)

MONITOR_EVENTS = _schema(
    ("event_id", T.LongType()),
    ("kind", S),
    ("timestamp", TS),
    ("model", S),
    ("mae", D),
    ("rmse", D),
    ("service_id", S),
    ("cpu_utilization", D),
    ("memory_utilization", D),
    ("cost_savings", D),
)

EXPERIMENT_RUNS = _schema(
    ("run_id", S),
    ("experiment", S),
    ("name", S),
    ("status", S),
    ("params", T.MapType(S, S)),
    ("metrics", T.MapType(S, D)),
    ("start_time", TS),
)

STAGE_CHANGES = _schema(
    ("model_name", S),
    ("version", T.IntegerType()),
    ("stage", S),
    ("changed_at", TS),
)

TABLES = {
    "workload_metrics": WORKLOAD_METRICS,
    "predictions": PREDICTIONS,
    "recommendations": RECOMMENDATIONS,
    "model_performance": MODEL_PERFORMANCE,
    "service_features": SERVICE_FEATURES,
    "feature_requests": FEATURE_REQUESTS,
    "monitor_events": MONITOR_EVENTS,
    "experiment_runs": EXPERIMENT_RUNS,
    "stage_changes": STAGE_CHANGES,
}

# The three utilizations and the four measures.
METRICS = ("cpu_utilization", "memory_utilization", "network_utilization")
MEASURES = METRICS + ("cost",)
# Natural key of a reading and of a forecast.
READING_KEY = ("timestamp", "service_id", "cluster_id")
SERIES = ("service_id", "cluster_id")
# Longest id the stored tables accept.
MAX_ID_LENGTH = 50
