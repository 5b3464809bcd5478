"""Reference SQL for the reports that lead to action, in DuckDB's dialect."""

from fleetscope.operators.reports_sql import CURRENT_PREDICTIONS_CTE, CURRENT_READINGS_CTE

HIGH_CPU_INCIDENTS_SQL = f"""
WITH {CURRENT_READINGS_CTE},
r AS (
  SELECT *, cpu_utilization > 0.85 AS hot, lead(timestamp) OVER s AS next_at,
         row_number() OVER s - row_number() OVER (PARTITION BY service_id, cluster_id, cpu_utilization > 0.85 ORDER BY timestamp) AS island
  FROM cur WHERE cpu_utilization IS NOT NULL
  WINDOW s AS (PARTITION BY service_id, cluster_id ORDER BY timestamp)),
i AS (
  SELECT service_id, cluster_id, island, min(timestamp) AS started_at, max(timestamp) AS last_hot_at,
         arg_max(coalesce(next_at, TIMESTAMP '9999-01-01'), timestamp) AS next_at, count(*) AS hot_readings,
         max(cpu_utilization) AS peak_cpu, sum(cost) AS cost, coalesce(bool_or(scale_event = 1), false) AS scaled
  FROM r WHERE hot GROUP BY ALL)
SELECT service_id, cluster_id, started_at, last_hot_at, nullif(next_at, TIMESTAMP '9999-01-01') AS recovered_at,
       hot_readings, peak_cpu, cost,
       EXISTS (SELECT 1 FROM predictions p JOIN r USING (service_id, cluster_id)
               WHERE r.hot AND timezone('UTC', p.timestamp) = r.timestamp AND p.predicted_cpu > 0.8
                 AND r.service_id = i.service_id AND r.cluster_id = i.cluster_id AND r.island = i.island
                 AND timezone('UTC', p.created_at) < i.started_at) AS warned,
       scaled
FROM i
"""

ADVICE_OUTCOMES_SQL = f"""
WITH {CURRENT_READINGS_CTE},
a AS (
  SELECT id, action_type, service_id, cluster_id, timezone('UTC', execution_timestamp) AS t
  FROM recommendations WHERE executed AND execution_timestamp IS NOT NULL),
w AS (
  SELECT a.id, a.action_type,
         count(r.timestamp) FILTER (WHERE r.timestamp < t) AS readings_before,
         count(r.timestamp) FILTER (WHERE r.timestamp >= t) AS readings_after,
         avg(cpu_utilization) FILTER (WHERE r.timestamp < t) AS avg_cpu_before,
         avg(cpu_utilization) FILTER (WHERE r.timestamp >= t) AS avg_cpu_after,
         avg(cost) FILTER (WHERE r.timestamp < t) AS avg_cost_before,
         avg(cost) FILTER (WHERE r.timestamp >= t) AS avg_cost_after
  FROM a LEFT JOIN cur r
    ON r.service_id = a.service_id AND r.cluster_id = a.cluster_id
   AND r.timestamp >= t - INTERVAL 24 HOUR AND r.timestamp < t + INTERVAL 24 HOUR
  GROUP BY ALL)
SELECT *, avg_cost_after - avg_cost_before AS cost_change FROM w
"""

COST_ANOMALIES_SQL = f"""
WITH {CURRENT_READINGS_CTE},
d AS (
  SELECT service_id, cluster_id, CAST(timestamp AS DATE) AS date, coalesce(sum(cost), 0) AS daily_cost
  FROM cur GROUP BY ALL),
first AS (SELECT service_id, cluster_id, min(date) AS first_date FROM d GROUP BY ALL),
past AS (
  SELECT d.service_id, d.cluster_id, d.date, d.daily_cost, coalesce(e.daily_cost, 0) AS cost
  FROM d JOIN first f ON d.service_id = f.service_id AND d.cluster_id IS NOT DISTINCT FROM f.cluster_id
  CROSS JOIN range(1, 8) AS back(n)
  LEFT JOIN d e ON e.service_id = d.service_id AND e.cluster_id IS NOT DISTINCT FROM d.cluster_id AND e.date = d.date - CAST(back.n AS INT)
  WHERE f.first_date <= d.date - 7),
s AS (
  SELECT service_id, cluster_id, date, avg(cost) AS trailing_mean, stddev_samp(cost) AS trailing_std, min(cost) = max(cost) AS equal
  FROM past GROUP BY ALL),
z AS (
  SELECT d.*, trailing_mean, trailing_std, CASE WHEN NOT equal THEN (daily_cost - trailing_mean) / trailing_std END AS z_score
  FROM d LEFT JOIN s ON s.service_id = d.service_id AND s.cluster_id IS NOT DISTINCT FROM d.cluster_id AND s.date = d.date)
SELECT *, coalesce(abs(z_score) > 3, false) AS anomalous FROM z
"""

FORECAST_COVERAGE_SQL = f"""
WITH {CURRENT_READINGS_CTE},
p AS (SELECT DISTINCT timezone('UTC', timestamp) AS timestamp, service_id, cluster_id, 1 AS forecast FROM predictions)
SELECT r.service_id, CAST(r.timestamp AS DATE) AS date, count(*) AS readings, count(forecast) AS forecasts,
       count(forecast) / count(*) AS coverage
FROM cur r LEFT JOIN p ON r.timestamp = p.timestamp AND r.service_id = p.service_id AND r.cluster_id = p.cluster_id
GROUP BY ALL
"""

RETRAINING_CHECK_SQL = f"""
WITH {CURRENT_READINGS_CTE}, {CURRENT_PREDICTIONS_CTE},
r AS (SELECT *, CASE WHEN timestamp >= TIMESTAMP '2024-01-29' THEN CAST(date_trunc('week', timestamp) AS DATE) END AS week FROM cur),
v AS (
  SELECT week, 1 AS measure, 'cpu_utilization' AS name, cpu_utilization AS value FROM r
  UNION ALL SELECT week, 2, 'memory_utilization', memory_utilization FROM r
  UNION ALL SELECT week, 3, 'network_utilization', network_utilization FROM r
  UNION ALL SELECT week, 4, 'cost', cost FROM r),
both_samples AS (
  SELECT w.week, v.measure, v.name, v.value, v.week IS NULL AS old
  FROM (SELECT DISTINCT week FROM r WHERE week IS NOT NULL) w JOIN v ON v.week IS NULL OR v.week = w.week
  WHERE v.value IS NOT NULL),
run AS (
  SELECT week, measure, name, count(*) FILTER (WHERE old) OVER o AS co, count(*) FILTER (WHERE NOT old) OVER o AS cn,
         count(*) FILTER (WHERE old) OVER a AS n, count(*) FILTER (WHERE NOT old) OVER a AS m
  FROM both_samples
  WINDOW o AS (PARTITION BY week, measure ORDER BY value RANGE UNBOUNDED PRECEDING), a AS (PARTITION BY week, measure)),
ks AS (
  SELECT week, measure, name, max(abs(co / n - cn / m)) * sqrt(any_value(n) * any_value(m) / (any_value(n) + any_value(m))) AS l
  FROM run WHERE n > 0 AND m > 0 GROUP BY ALL),
drift AS (
  SELECT week, list(name ORDER BY measure) AS names FROM ks
  WHERE l >= 0.2 AND 2 * list_sum([(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END) * exp(-2.0 * k * k * l * l) FOR k IN range(1, 101)]) < 0.05
  GROUP BY week),
e AS (
  SELECT r.week, avg(abs(cpu_utilization - predicted_cpu)) AS mae_cpu, sqrt(avg((cpu_utilization - predicted_cpu) ** 2)) AS rmse_cpu
  FROM r JOIN cp p ON r.timestamp = p.timestamp AND r.service_id = p.service_id AND r.cluster_id = p.cluster_id
  GROUP BY ALL)
SELECT w.week, mae_cpu, rmse_cpu, coalesce(names, []) AS drifted_features,
       names IS NOT NULL OR coalesce(mae_cpu > 0.10, false) OR coalesce(rmse_cpu > 0.15, false) AS retrain
FROM (SELECT DISTINCT week FROM r WHERE week IS NOT NULL) w LEFT JOIN e ON e.week = w.week LEFT JOIN drift ON drift.week = w.week
"""
