"""Reference SQL for the usage reports, in DuckDB's dialect.

Each constant states what one report returns over the stored tables
registered as views under their own names; the test-suite runs them in
DuckDB and compares with the Spark results. Timestamps are turned into naive
UTC first so truncation does not depend on the engine's time zone, and
rounding goes through a decimal so halves round away from zero as Spark's
``round`` does.
"""

# Current readings: NaN as NULL, one row per natural key (latest ingest wins).
CURRENT_READINGS_CTE = """
cur AS (
  SELECT reading_id, ts AS timestamp, service_id, cluster_id,
         cpu_utilization, memory_utilization, network_utilization, cost, scale_event
  FROM (
    SELECT reading_id, timezone('UTC', "timestamp") AS ts, service_id, cluster_id,
           CASE WHEN isnan(cpu_utilization) THEN NULL ELSE cpu_utilization END AS cpu_utilization,
           CASE WHEN isnan(memory_utilization) THEN NULL ELSE memory_utilization END AS memory_utilization,
           CASE WHEN isnan(network_utilization) THEN NULL ELSE network_utilization END AS network_utilization,
           CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
           scale_event,
           row_number() OVER (PARTITION BY "timestamp", service_id, cluster_id
                              ORDER BY ingested_at DESC, reading_id DESC) AS rn
    FROM workload_metrics)
  WHERE rn = 1)
"""

# Current forecasts: one per reading key, latest created_at then highest id.
CURRENT_PREDICTIONS_CTE = """
cp AS (
  SELECT id, ts AS timestamp, service_id, cluster_id, predicted_cpu, predicted_memory,
         predicted_network, model_version
  FROM (
    SELECT id, timezone('UTC', "timestamp") AS ts, service_id, cluster_id, predicted_cpu,
           predicted_memory, predicted_network, model_version,
           row_number() OVER (PARTITION BY "timestamp", service_id, cluster_id
                              ORDER BY created_at DESC, id DESC) AS rn
    FROM predictions)
  WHERE rn = 1)
"""

AS_OF = "TIMESTAMP '2024-04-01 00:00:00'"


def _r(expr: str, digits: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 12)), {digits}) AS DOUBLE)"


HOURLY_METRICS_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT date_trunc('hour', timestamp) AS hour, service_id, cluster_id,
       count(*) AS record_count,
       avg(cpu_utilization) AS avg_cpu, min(cpu_utilization) AS min_cpu,
       max(cpu_utilization) AS max_cpu,
       quantile_cont(cpu_utilization, 0.25) AS q1_cpu,
       quantile_cont(cpu_utilization, 0.5) AS median_cpu,
       quantile_cont(cpu_utilization, 0.75) AS q3_cpu,
       quantile_cont(cpu_utilization, 0.95) AS p95_cpu,
       stddev_samp(cpu_utilization) AS stddev_cpu,
       avg(memory_utilization) AS avg_memory, max(memory_utilization) AS max_memory,
       quantile_cont(memory_utilization, 0.95) AS p95_memory,
       avg(network_utilization) AS avg_network, max(network_utilization) AS max_network,
       sum(cost) AS total_cost, avg(cost) AS avg_cost,
       count(*) FILTER (WHERE scale_event = 1) AS scale_events
FROM cur
WHERE timestamp >= {AS_OF} - INTERVAL 30 DAY
GROUP BY ALL
"""

TOP_CONSUMERS_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT service_id, cluster_id,
       avg(cpu_utilization) AS avg_cpu, max(cpu_utilization) AS peak_cpu,
       avg(memory_utilization) AS avg_memory, max(memory_utilization) AS peak_memory,
       sum(cost) AS total_cost, count(*) AS observation_count,
       count(*) FILTER (WHERE scale_event = 1) AS scaling_events,
       sum(cost) / count(*) AS cost_per_observation
FROM cur
WHERE timestamp >= {AS_OF} - INTERVAL 7 DAY
GROUP BY ALL
ORDER BY total_cost DESC NULLS LAST, service_id ASC NULLS LAST, cluster_id ASC NULLS LAST
LIMIT 50
"""

PREDICTION_VS_ACTUAL_SQL = f"""
WITH {CURRENT_READINGS_CTE}, {CURRENT_PREDICTIONS_CTE}
SELECT date_trunc('hour', r.timestamp) AS hour, r.service_id,
       count(*) AS samples,
       avg(r.cpu_utilization) AS avg_actual_cpu, avg(p.predicted_cpu) AS avg_predicted_cpu,
       avg(r.memory_utilization) AS avg_actual_memory,
       avg(p.predicted_memory) AS avg_predicted_memory,
       {_r("avg(abs(r.cpu_utilization - p.predicted_cpu))", 4)} AS mae_cpu,
       {_r("sqrt(avg((r.cpu_utilization - p.predicted_cpu) ^ 2))", 4)} AS rmse_cpu,
       {_r("avg(abs(r.memory_utilization - p.predicted_memory))", 4)} AS mae_memory,
       count(p.id) AS predictions_available
FROM cur r
LEFT JOIN cp p
  ON r.timestamp = p.timestamp AND r.service_id = p.service_id AND r.cluster_id = p.cluster_id
WHERE r.timestamp >= {AS_OF} - INTERVAL 7 DAY
GROUP BY ALL
"""

_SAVINGS_STATS = """
SELECT service_id, cluster_id,
       avg(cpu_utilization) AS avg_cpu,
       quantile_cont(cpu_utilization, 0.95) AS p95_cpu,
       quantile_cont(cpu_utilization, 0.05) AS p5_cpu,
       max(cpu_utilization) AS max_cpu,
       sum(cost) AS total_cost, count(*) AS observation_count
FROM cur
WHERE timestamp >= {as_of} - INTERVAL 30 DAY
GROUP BY ALL
HAVING avg(cpu_utilization) > {floor}
"""

COST_OPPORTUNITIES_SQL = f"""
WITH {CURRENT_READINGS_CTE},
s AS ({_SAVINGS_STATS.format(as_of=AS_OF, floor=0.05)})
SELECT service_id, cluster_id, avg_cpu, p95_cpu, p5_cpu, max_cpu, total_cost, observation_count,
       {_r("100 * (1 - p95_cpu / greatest(avg_cpu, 0.1))", 2)} AS potential_optimization_percent,
       {_r("total_cost * (1 - p95_cpu / greatest(avg_cpu, 0.1))", 2)} AS potential_savings
FROM s
ORDER BY potential_savings DESC NULLS LAST, service_id ASC NULLS LAST, cluster_id ASC NULLS LAST
LIMIT 100
"""

ANOMALOUS_HOURS_SQL = f"""
WITH {CURRENT_READINGS_CTE},
g AS (
  SELECT date_trunc('hour', timestamp) AS hour, service_id, cluster_id,
         count(*) AS total_observations,
         count(*) FILTER (WHERE scale_event = 1) AS scale_events,
         avg(cpu_utilization) AS avg_cpu, max(cpu_utilization) AS max_cpu,
         quantile_cont(cpu_utilization, 0.95) AS p95_cpu,
         avg(memory_utilization) AS avg_memory, max(memory_utilization) AS max_memory,
         count(*) FILTER (WHERE cpu_utilization > 0.8) AS high_cpu_count,
         count(*) FILTER (WHERE memory_utilization > 0.8) AS high_memory_count
  FROM cur
  WHERE timestamp >= {AS_OF} - INTERVAL 7 DAY
  GROUP BY ALL)
SELECT hour, service_id, cluster_id, total_observations, scale_events,
       {_r("100.0 * scale_events / total_observations", 2)} AS scale_event_rate,
       avg_cpu, max_cpu, p95_cpu, avg_memory, max_memory, high_cpu_count, high_memory_count
FROM g
WHERE scale_events > 0 OR max_cpu > 0.85 OR max_memory > 0.85
"""

DAILY_SUMMARY_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT CAST(timestamp AS DATE) AS date, service_id,
       count(*) AS total_records,
       count(DISTINCT cluster_id) AS unique_clusters,
       {_r("avg(cpu_utilization)", 4)} AS avg_cpu,
       {_r("max(cpu_utilization)", 4)} AS max_cpu,
       {_r("quantile_cont(cpu_utilization, 0.95)", 4)} AS p95_cpu,
       {_r("avg(memory_utilization)", 4)} AS avg_memory,
       {_r("quantile_cont(memory_utilization, 0.95)", 4)} AS p95_memory,
       {_r("avg(network_utilization)", 4)} AS avg_network,
       {_r("sum(cost)", 2)} AS total_cost,
       {_r("sum(cost) / count(*)", 4)} AS avg_cost_per_record,
       CAST(sum(scale_event) AS BIGINT) AS total_scale_events,
       count(*) FILTER (WHERE cpu_utilization > 0.85) AS high_cpu_events,
       count(*) FILTER (WHERE memory_utilization > 0.85) AS high_memory_events
FROM cur
WHERE timestamp >= {AS_OF} - INTERVAL 30 DAY
GROUP BY ALL
"""

MODEL_PERFORMANCE_TREND_SQL = f"""
SELECT CAST(timezone('UTC', evaluation_date) AS DATE) AS date, model_name,
       count(*) AS evaluations,
       {_r("avg(mae)", 6)} AS avg_mae,
       {_r("min(mae)", 6)} AS best_mae,
       {_r("max(mae)", 6)} AS worst_mae,
       {_r("avg(rmse)", 6)} AS avg_rmse,
       {_r("avg(mape)", 2)} AS avg_mape,
       {_r("avg(f1_score)", 4)} AS avg_f1,
       {_r("avg(auc_roc)", 4)} AS avg_auc,
       {_r("avg(training_time_seconds)", 2)} AS avg_training_time,
       {_r("avg(data_size)", 0)} AS avg_data_size
FROM model_performance
GROUP BY ALL
"""

RECOMMENDATION_IMPACT_SQL = f"""
SELECT CAST(timezone('UTC', execution_timestamp) AS DATE) AS execution_date, action_type,
       count(*) AS total_recommendations,
       count(*) FILTER (WHERE executed) AS executed,
       {_r("100.0 * count(*) FILTER (WHERE executed) / count(*)", 2)} AS execution_rate,
       {_r("sum(estimated_cost_savings)", 2)} AS total_estimated_savings,
       {_r("avg(estimated_cost_savings)", 2)} AS avg_estimated_savings,
       {_r("avg(estimated_improvement)", 4)} AS avg_estimated_improvement,
       {_r("avg(impact_achieved)", 4)} AS avg_impact_achieved,
       count(*) FILTER (WHERE impact_achieved > 0) AS successful_implementations
FROM recommendations
WHERE execution_timestamp IS NOT NULL
GROUP BY ALL
"""

CLUSTER_EFFICIENCY_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT date_trunc('hour', timestamp) AS hour, cluster_id,
       count(DISTINCT service_id) AS active_services,
       count(*) AS total_observations,
       {_r("avg(cpu_utilization)", 4)} AS cluster_avg_cpu,
       {_r("stddev_samp(cpu_utilization)", 4)} AS cpu_stddev,
       {_r("avg(memory_utilization)", 4)} AS cluster_avg_memory,
       {_r("stddev_samp(memory_utilization)", 4)} AS memory_stddev,
       {_r("sum(cost)", 2)} AS cluster_cost,
       count(*) FILTER (WHERE cpu_utilization > 0.8) AS high_cpu_observations,
       count(*) FILTER (WHERE scale_event = 1) AS scaling_events,
       {_r("avg(cpu_utilization + memory_utilization) / 2", 4)} AS avg_resource_utilization
FROM cur
WHERE timestamp >= {AS_OF} - INTERVAL 7 DAY
GROUP BY ALL
"""

HOURLY_AGGREGATES_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT date_trunc('hour', timestamp) AS hour, service_id, cluster_id,
       avg(cpu_utilization) AS avg_cpu, max(cpu_utilization) AS max_cpu,
       quantile_cont(cpu_utilization, 0.95) AS p95_cpu,
       avg(memory_utilization) AS avg_memory, max(memory_utilization) AS max_memory,
       quantile_cont(memory_utilization, 0.95) AS p95_memory,
       avg(network_utilization) AS avg_network, max(network_utilization) AS max_network,
       sum(cost) AS total_cost, count(*) AS record_count,
       CAST(sum(scale_event) AS BIGINT) AS scale_events
FROM cur
GROUP BY ALL
"""

TOP_RESOURCE_CONSUMERS_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT service_id, cluster_id,
       avg(cpu_utilization) AS avg_cpu, avg(memory_utilization) AS avg_memory,
       avg(network_utilization) AS avg_network,
       sum(cost) AS total_cost, count(*) AS observation_count
FROM cur
WHERE timestamp >= {AS_OF} - INTERVAL 7 DAY
GROUP BY ALL
ORDER BY total_cost DESC NULLS LAST, service_id ASC NULLS LAST, cluster_id ASC NULLS LAST
LIMIT 20
"""

PREDICTION_ACCURACY_SQL = f"""
WITH {CURRENT_READINGS_CTE}, {CURRENT_PREDICTIONS_CTE}
SELECT date_trunc('hour', r.timestamp) AS hour, r.service_id,
       avg(r.cpu_utilization) AS actual_cpu, avg(p.predicted_cpu) AS predicted_cpu,
       avg(abs(r.cpu_utilization - p.predicted_cpu)) AS mae_cpu,
       avg(r.memory_utilization) AS actual_memory, avg(p.predicted_memory) AS predicted_memory,
       avg(abs(r.memory_utilization - p.predicted_memory)) AS mae_memory,
       count(*) AS samples
FROM cur r
LEFT JOIN cp p ON r.service_id = p.service_id AND r.timestamp = p.timestamp
WHERE r.timestamp >= {AS_OF} - INTERVAL 30 DAY
GROUP BY ALL
"""

COST_OPTIMIZATION_POTENTIAL_SQL = f"""
WITH {CURRENT_READINGS_CTE},
s AS ({_SAVINGS_STATS.format(as_of=AS_OF, floor=0.1)})
SELECT service_id, cluster_id, avg_cpu, p95_cpu, p5_cpu, total_cost,
       total_cost * (1 - p95_cpu / greatest(avg_cpu, 0.1)) AS potential_savings
FROM s
"""

SCALING_HOURS_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT date_trunc('hour', timestamp) AS hour, service_id,
       count(*) AS scale_events,
       avg(cpu_utilization) AS avg_cpu, max(cpu_utilization) AS max_cpu,
       count(*) FILTER (WHERE scale_event = 1) AS scaling_instances
FROM cur
WHERE timestamp >= {AS_OF} - INTERVAL 7 DAY
GROUP BY ALL
HAVING count(*) FILTER (WHERE scale_event = 1) > 0
"""

MODEL_VERSION_ACCURACY_SQL = f"""
WITH {CURRENT_READINGS_CTE}, {CURRENT_PREDICTIONS_CTE}
SELECT p.model_version, CAST(r.timestamp AS DATE) AS date,
       count(*) AS n,
       avg(abs(r.cpu_utilization - p.predicted_cpu)) AS mae_cpu,
       avg(p.predicted_cpu - r.cpu_utilization) AS bias_cpu
FROM cur r
JOIN cp p
  ON r.timestamp = p.timestamp AND r.service_id = p.service_id AND r.cluster_id = p.cluster_id
WHERE r.cpu_utilization IS NOT NULL AND p.predicted_cpu IS NOT NULL
GROUP BY ALL
"""

LATE_ARRIVALS_SQL = """
WITH d AS (
  SELECT cluster_id, CAST(timezone('UTC', "timestamp") AS DATE) AS date,
         (epoch_us(ingested_at) - epoch_us("timestamp")) / 1e6 AS delay
  FROM workload_metrics)
SELECT cluster_id, date, count(*) AS readings,
       count(*) FILTER (WHERE delay > 3600) AS late_readings,
       count(*) FILTER (WHERE delay > 3600) / count(*) AS late_share,
       avg(delay) AS avg_delay_seconds, max(delay) AS max_delay_seconds
FROM d GROUP BY ALL
"""
