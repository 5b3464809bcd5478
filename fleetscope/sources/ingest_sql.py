"""Reference SQL for validation, constraints and loading, in DuckDB's dialect."""

ACCEPTED_CTE = """
acc AS (
  SELECT reading_id, "timestamp", service_id, cluster_id,
         CASE WHEN isnan(cpu_utilization) THEN NULL ELSE cpu_utilization END AS cpu_utilization,
         CASE WHEN isnan(memory_utilization) THEN NULL ELSE memory_utilization END AS memory_utilization,
         CASE WHEN isnan(network_utilization) THEN NULL ELSE network_utilization END AS network_utilization,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         CAST(coalesce(scale_event, 0) AS INTEGER) AS scale_event, ingested_at
  FROM workload_metrics),
ok AS (
  SELECT * FROM acc
  WHERE "timestamp" IS NOT NULL AND service_id IS NOT NULL AND cluster_id IS NOT NULL
    AND cpu_utilization IS NOT NULL AND memory_utilization IS NOT NULL
    AND network_utilization IS NOT NULL AND cost IS NOT NULL
    AND length(service_id) <= 50 AND length(cluster_id) <= 50)
"""

INGEST_TELEMETRY_SQL = f"""
WITH {ACCEPTED_CTE}
SELECT reading_id, timezone('UTC', "timestamp") AS timestamp, service_id, cluster_id, cpu_utilization,
       memory_utilization, network_utilization, cost, scale_event
FROM (SELECT *, row_number() OVER (PARTITION BY "timestamp", service_id, cluster_id
                                   ORDER BY ingested_at DESC NULLS LAST, reading_id DESC) AS rn FROM ok)
WHERE rn = 1
"""

UPSERT_READINGS_SQL = f"""
WITH {ACCEPTED_CTE},
r AS (
  SELECT *, row_number() OVER (PARTITION BY "timestamp", service_id, cluster_id
                               ORDER BY ingested_at DESC NULLS LAST, reading_id DESC) AS rn
  FROM ok),
w AS (SELECT * FROM r WHERE rn = 1)
SELECT l.reading_id, timezone('UTC', l."timestamp") AS timestamp, l.service_id, l.cluster_id,
       timezone('UTC', l.ingested_at) AS ingested_at,
       CASE WHEN l.reading_id IS NOT DISTINCT FROM w.reading_id
             AND l.cpu_utilization IS NOT DISTINCT FROM w.cpu_utilization
             AND l.memory_utilization IS NOT DISTINCT FROM w.memory_utilization
             AND l.network_utilization IS NOT DISTINCT FROM w.network_utilization
             AND l.cost IS NOT DISTINCT FROM w.cost AND l.scale_event IS NOT DISTINCT FROM w.scale_event
             AND l.ingested_at IS NOT DISTINCT FROM w.ingested_at
            THEN 'duplicate' ELSE 'superseded' END AS reason
FROM r l JOIN w ON l."timestamp" = w."timestamp" AND l.service_id = w.service_id
               AND l.cluster_id = w.cluster_id
WHERE l.rn > 1
"""

LOAD_PREDICTIONS_SQL = """
SELECT id, timezone('UTC', "timestamp") AS timestamp, service_id, cluster_id, predicted_cpu,
       predicted_memory, predicted_network, recommended_action, confidence, model_version,
       timezone('UTC', created_at) AS created_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY "timestamp", service_id, cluster_id
                               ORDER BY created_at DESC, id DESC) AS rn
  FROM predictions
  WHERE "timestamp" IS NOT NULL AND service_id IS NOT NULL AND cluster_id IS NOT NULL
    AND predicted_cpu IS NOT NULL AND predicted_memory IS NOT NULL AND predicted_network IS NOT NULL
    AND length(service_id) <= 50 AND length(cluster_id) <= 50)
WHERE rn = 1
"""

ENFORCE_CONSTRAINTS_SQL = """
SELECT id, CAST(coalesce(priority, 3) AS INTEGER) AS priority, coalesce(executed, false) AS executed,
       list_filter([
         CASE WHEN "timestamp" IS NULL THEN 'timestamp_null' END,
         CASE WHEN service_id IS NULL THEN 'service_id_null' END,
         CASE WHEN cluster_id IS NULL THEN 'cluster_id_null' END,
         CASE WHEN action_type IS NULL THEN 'action_type_null' END,
         CASE WHEN length(service_id) > 50 THEN 'service_id_too_long' END,
         CASE WHEN length(cluster_id) > 50 THEN 'cluster_id_too_long' END,
         CASE WHEN length(action_type) > 50 THEN 'action_type_too_long' END], lambda x: x IS NOT NULL)
       AS violations
FROM recommendations
"""

VALIDATE_TELEMETRY_SQL = """
WITH s AS (
  SELECT CAST(count(*) AS DOUBLE) AS rows,
         CAST(coalesce(sum((reading_id IS NULL)::INT + ("timestamp" IS NULL)::INT + (service_id IS NULL)::INT
           + (cluster_id IS NULL)::INT + (cpu_utilization IS NULL OR isnan(cpu_utilization))::INT
           + (memory_utilization IS NULL OR isnan(memory_utilization))::INT
           + (network_utilization IS NULL OR isnan(network_utilization))::INT
           + (cost IS NULL OR isnan(cost))::INT + (scale_event IS NULL)::INT
           + (ingested_at IS NULL)::INT), 0) AS DOUBLE) AS nulls
  FROM workload_metrics),
r AS (
  SELECT 'non_empty' AS rule, rows >= 1 AS passed, rows AS observed, 1.0 AS "limit" FROM s
  UNION ALL SELECT 'required_columns', true, 3.0, 3.0
  UNION ALL SELECT 'null_cells', nulls < 0.05 * rows, nulls, 0.05 * rows FROM s)
SELECT * FROM r
UNION ALL
SELECT 'overall', count(*) FILTER (WHERE NOT passed) = 0, CAST(count(*) FILTER (WHERE NOT passed) AS DOUBLE), 0.0
FROM r
"""

EXPORT_METRIC_HISTORY_SQL = """
SELECT DISTINCT event_id, kind, timezone('UTC', "timestamp") AS timestamp, model, mae, rmse, service_id,
       cpu_utilization, memory_utilization, cost_savings
FROM monitor_events
"""

COMPACT_READINGS_SQL = """
WITH accepted AS (
  SELECT *, row_number() OVER (PARTITION BY timestamp, service_id, cluster_id
                               ORDER BY ingested_at DESC NULLS LAST, reading_id DESC) AS version
  FROM workload_metrics
  WHERE timestamp IS NOT NULL AND length(service_id) <= 50 AND length(cluster_id) <= 50
    AND NOT isnan(coalesce(cost, 'nan')) AND NOT isnan(coalesce(cpu_utilization, 'nan'))
    AND NOT isnan(coalesce(memory_utilization, 'nan')) AND NOT isnan(coalesce(network_utilization, 'nan'))
)
SELECT CAST(date_trunc('month', timestamp) AS DATE) AS month, count(*) AS rows_before,
       count(*) FILTER (WHERE version = 1 OR timestamp >= TIMESTAMPTZ '2024-03-01 00:00:00+00') AS rows_after,
       sum(cost) FILTER (WHERE version = 1) AS current_cost
FROM accepted GROUP BY 1
"""
