"""Reference SQL for the final state of the streaming jobs, in DuckDB's dialect.

A stream that has consumed the whole table must end where these batch
statements do.
"""

from fleetscope.sources.ingest_sql import INGEST_TELEMETRY_SQL

STREAM_INGEST_TELEMETRY_SQL = INGEST_TELEMETRY_SQL

STREAM_RESOURCE_ALERTS_SQL = """
SELECT 'high_cpu' AS type, timezone('UTC', "timestamp") AS timestamp, service_id, cluster_id,
       reading_id, cpu
FROM (
  SELECT "timestamp", service_id, cluster_id, reading_id,
         CASE WHEN isnan(cpu_utilization) THEN NULL ELSE cpu_utilization END AS cpu,
         row_number() OVER (PARTITION BY "timestamp", service_id, cluster_id
                            ORDER BY ingested_at ASC, reading_id ASC) AS rn
  FROM workload_metrics)
WHERE rn = 1 AND cpu > 0.85
"""

STREAM_CLUSTER_FEATURES_SQL = """
WITH c AS (
  SELECT timezone('UTC', "timestamp") AS timestamp, service_id, cluster_id,
         CASE WHEN isnan(cpu_utilization) THEN NULL ELSE cpu_utilization END AS cpu,
         CASE WHEN isnan(memory_utilization) THEN NULL ELSE memory_utilization END AS mem,
         row_number() OVER (PARTITION BY "timestamp", service_id, cluster_id
                            ORDER BY ingested_at DESC, reading_id DESC) AS rn
  FROM workload_metrics
  WHERE ingested_at < date_trunc('hour', "timestamp") + INTERVAL 2 HOUR)
SELECT cluster_id, date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS feature_timestamp,
       count(DISTINCT service_id) AS total_services, avg(cpu) AS avg_cpu, max(cpu) AS max_cpu,
       avg(mem) AS avg_memory, max(mem) AS max_memory, avg(1 - (cpu + mem) / 2) AS cluster_health_score
FROM c WHERE rn = 1 GROUP BY ALL
"""
