"""Reference SQL for the profiling tables, in DuckDB's dialect.

Raw telemetry as read, every row counted, NaN taken as NULL.
"""

from fleetscope.operators.reports_sql import _r

RAW_CTE = """
raw AS (
  SELECT reading_id, timezone('UTC', "timestamp") AS timestamp, service_id, cluster_id,
         CASE WHEN isnan(cpu_utilization) THEN NULL ELSE cpu_utilization END AS cpu_utilization,
         CASE WHEN isnan(memory_utilization) THEN NULL ELSE memory_utilization END AS memory_utilization,
         CASE WHEN isnan(network_utilization) THEN NULL ELSE network_utilization END AS network_utilization,
         CASE WHEN isnan(cost) THEN NULL ELSE cost END AS cost,
         scale_event, ingested_at
  FROM workload_metrics)
"""

LONG_CTE = """
long AS (
  SELECT measure, value FROM (
    UNPIVOT (SELECT cpu_utilization, memory_utilization, network_utilization, cost,
                    CAST(scale_event AS DOUBLE) AS scale_event FROM raw)
    ON cpu_utilization, memory_utilization, network_utilization, cost, scale_event
    INTO NAME measure VALUE value)
  WHERE value IS NOT NULL)
"""

DESCRIBE_METRICS_SQL = f"""
WITH {RAW_CTE}, {LONG_CTE}
SELECT measure AS "column", count(value) AS count, avg(value) AS mean,
       stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY measure
"""

MISSING_PROFILE_SQL = f"""
WITH c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE reading_id IS NULL) AS reading_id,
         count(*) FILTER (WHERE "timestamp" IS NULL) AS "timestamp",
         count(*) FILTER (WHERE service_id IS NULL) AS service_id,
         count(*) FILTER (WHERE cluster_id IS NULL) AS cluster_id,
         count(*) FILTER (WHERE cpu_utilization IS NULL OR isnan(cpu_utilization)) AS cpu_utilization,
         count(*) FILTER (WHERE memory_utilization IS NULL OR isnan(memory_utilization)) AS memory_utilization,
         count(*) FILTER (WHERE network_utilization IS NULL OR isnan(network_utilization)) AS network_utilization,
         count(*) FILTER (WHERE cost IS NULL OR isnan(cost)) AS cost,
         count(*) FILTER (WHERE scale_event IS NULL) AS scale_event,
         count(*) FILTER (WHERE ingested_at IS NULL) AS ingested_at
  FROM workload_metrics)
SELECT "column", null_count, {_r("100.0 * null_count / n", 2)} AS null_percent
FROM (UNPIVOT c ON reading_id, "timestamp", service_id, cluster_id, cpu_utilization,
      memory_utilization, network_utilization, cost, scale_event, ingested_at
      INTO NAME "column" VALUE null_count)
WHERE null_count > 0
"""

CORRELATION_MATRIX_SQL = f"""
WITH {RAW_CTE},
names AS (SELECT unnest(['cpu_utilization', 'memory_utilization', 'network_utilization', 'cost']) AS m),
pairs AS (SELECT a.m AS x, b.m AS y FROM names a, names b),
vals AS (
  SELECT p.x, p.y,
         CASE p.x WHEN 'cpu_utilization' THEN cpu_utilization WHEN 'memory_utilization' THEN memory_utilization
                  WHEN 'network_utilization' THEN network_utilization ELSE cost END AS xv,
         CASE p.y WHEN 'cpu_utilization' THEN cpu_utilization WHEN 'memory_utilization' THEN memory_utilization
                  WHEN 'network_utilization' THEN network_utilization ELSE cost END AS yv
  FROM raw, pairs p)
SELECT x, y,
       CASE WHEN regr_count(yv, xv) >= 2 AND regr_sxx(yv, xv) > 0 AND regr_syy(yv, xv) > 0
            THEN CASE WHEN x = y THEN 1.0
                      ELSE greatest(-1.0, least(1.0, regr_sxy(yv, xv) / sqrt(regr_sxx(yv, xv) * regr_syy(yv, xv)))) END
       END AS r
FROM vals GROUP BY x, y
"""

SEASONAL_PROFILE_SQL = f"""
WITH {RAW_CTE},
g AS (
  SELECT 'hour' AS grouping, CAST(hour(timestamp) AS INTEGER) AS bucket, * FROM raw
  UNION ALL
  SELECT 'day_of_week', CAST(isodow(timestamp) - 1 AS INTEGER), * FROM raw
  UNION ALL
  SELECT 'weekend', CASE WHEN isodow(timestamp) >= 6 THEN 1 ELSE 0 END, * FROM raw)
SELECT grouping, bucket, count(*) AS rows, avg(cpu_utilization) AS avg_cpu,
       avg(memory_utilization) AS avg_memory, avg(network_utilization) AS avg_network,
       avg(cost) AS avg_cost
FROM g GROUP BY grouping, bucket
"""

CLASS_PROFILE_SQL = f"""
WITH {RAW_CTE}
SELECT scale_event, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share,
       avg(cpu_utilization) AS cpu_mean, stddev_samp(cpu_utilization) AS cpu_std,
       min(cpu_utilization) AS cpu_min, max(cpu_utilization) AS cpu_max,
       avg(memory_utilization) AS memory_mean, stddev_samp(memory_utilization) AS memory_std,
       min(memory_utilization) AS memory_min, max(memory_utilization) AS memory_max,
       avg(network_utilization) AS network_mean, stddev_samp(network_utilization) AS network_std,
       min(network_utilization) AS network_min, max(network_utilization) AS network_max,
       avg(cost) AS cost_mean, stddev_samp(cost) AS cost_std, min(cost) AS cost_min, max(cost) AS cost_max
FROM raw GROUP BY scale_event
"""

SCALE_EVENT_TIMING_SQL = f"""
WITH {RAW_CTE}
SELECT 'hour' AS grouping, CAST(hour(timestamp) AS INTEGER) AS bucket, count(*) AS scale_events
FROM raw WHERE scale_event = 1 GROUP BY ALL
UNION ALL
SELECT 'day_of_week', CAST(isodow(timestamp) - 1 AS INTEGER), count(*)
FROM raw WHERE scale_event = 1 GROUP BY ALL
"""

SERVICE_PROFILE_SQL = f"""
WITH {RAW_CTE},
per AS (
  SELECT service_id, avg(cpu_utilization) AS avg_cpu, avg(memory_utilization) AS avg_memory,
         sum(cost) AS total_cost, CAST(sum(scale_event) AS BIGINT) AS scale_events
  FROM raw GROUP BY service_id),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY total_cost DESC NULLS LAST, service_id ASC NULLS FIRST) AS INTEGER) AS rank, *
  FROM per)
SELECT rank, service_id, {_r("avg_cpu", 4)} AS avg_cpu, {_r("avg_memory", 4)} AS avg_memory,
       {_r("total_cost", 4)} AS total_cost, scale_events,
       {_r("(SELECT sum(total_cost) FROM ranked WHERE rank <= 5) / (SELECT sum(cost) FROM raw)", 4)} AS top5_cost_share
FROM ranked WHERE rank <= 10
"""

CLUSTER_PROFILE_SQL = f"""
WITH {RAW_CTE}
SELECT cluster_id, {_r("avg(cpu_utilization)", 4)} AS avg_cpu,
       {_r("avg(memory_utilization)", 4)} AS avg_memory,
       {_r("avg(network_utilization)", 4)} AS avg_network,
       {_r("sum(cost)", 4)} AS total_cost, CAST(sum(scale_event) AS BIGINT) AS scale_events
FROM raw GROUP BY cluster_id
"""

DATASET_SUMMARY_SQL = f"""
WITH {RAW_CTE},
s AS (
  SELECT count(*) AS rows, count(DISTINCT service_id) AS services,
         count(DISTINCT cluster_id) AS clusters,
         CAST((epoch_us(max(timestamp)) - epoch_us(min(timestamp))) // 86400000000 AS BIGINT) AS span_days,
         CAST(sum(scale_event) AS BIGINT) AS scale_events,
         avg(cpu_utilization) AS cpu_mean, stddev_samp(cpu_utilization) AS cpu_std,
         avg(memory_utilization) AS memory_mean, stddev_samp(memory_utilization) AS memory_std,
         avg(network_utilization) AS network_mean, stddev_samp(network_utilization) AS network_std,
         sum(cost) AS total_cost, avg(cost) AS mean_cost,
         count(DISTINCT timestamp) AS ts_count
  FROM raw),
nc AS (
  SELECT CAST(sum((reading_id IS NULL)::INT + ("timestamp" IS NULL)::INT + (service_id IS NULL)::INT
       + (cluster_id IS NULL)::INT + (cpu_utilization IS NULL OR isnan(cpu_utilization))::INT
       + (memory_utilization IS NULL OR isnan(memory_utilization))::INT
       + (network_utilization IS NULL OR isnan(network_utilization))::INT
       + (cost IS NULL OR isnan(cost))::INT + (scale_event IS NULL)::INT
       + (ingested_at IS NULL)::INT) AS BIGINT) AS null_cells,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM workload_metrics)) AS duplicate_rows
  FROM workload_metrics)
SELECT rows, services, clusters, span_days, scale_events,
       scale_events / rows AS event_rate,
       CAST(floor(rows / (coalesce(scale_events, 0) + 1)) AS BIGINT) AS imbalance_ratio,
       cpu_mean, cpu_std, memory_mean, memory_std, network_mean, network_std,
       total_cost, mean_cost, total_cost / ts_count AS mean_cost_per_timestamp,
       null_cells, duplicate_rows
FROM s, nc
"""

HISTOGRAMS_SQL = f"""
WITH {RAW_CTE},
long AS (
  SELECT measure, value FROM (
    UNPIVOT (SELECT cpu_utilization, memory_utilization, network_utilization, cost FROM raw)
    ON cpu_utilization, memory_utilization, network_utilization, cost
    INTO NAME measure VALUE value)
  WHERE value IS NOT NULL),
rng AS (
  SELECT measure,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM long GROUP BY measure),
grid AS (
  SELECT measure, lo, hi, (hi - lo) / 50.0 AS w, CAST(b AS INTEGER) AS bin
  FROM rng, range(1, 51) t(b)),
edges AS (
  SELECT measure, bin, lo + (bin - 1) * w AS lower,
         CASE WHEN bin = 50 THEN hi ELSE lo + (bin + 1 - 1) * w END AS upper FROM grid)
SELECT e.measure, e.bin, e.lower, e.upper,
       (SELECT count(*) FROM long l
        WHERE l.measure = e.measure AND l.value >= e.lower
          AND (l.value < e.upper OR e.bin = 50)) AS count
FROM edges e
"""

BOX_STATS_SQL = f"""
WITH {RAW_CTE},
g AS (
  SELECT 'all' AS "group", * FROM raw
  UNION ALL
  SELECT CAST(scale_event AS VARCHAR), * FROM raw WHERE scale_event IS NOT NULL),
long AS (
  SELECT "group", measure, value FROM (
    UNPIVOT (SELECT "group", cpu_utilization, memory_utilization, network_utilization, cost FROM g)
    ON cpu_utilization, memory_utilization, network_utilization, cost
    INTO NAME measure VALUE value)
  WHERE value IS NOT NULL),
q AS (
  SELECT measure, "group", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
         quantile_cont(value, 0.75) AS q3
  FROM long GROUP BY ALL)
SELECT q.measure, q."group", q1, median, q3, q3 - q1 AS iqr,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN long l ON l.measure = q.measure AND l."group" = q."group"
GROUP BY ALL
"""
