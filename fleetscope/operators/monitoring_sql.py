"""Reference SQL for monitoring, run and model selection, in DuckDB's dialect."""

from fleetscope.operators.reports_sql import CURRENT_READINGS_CTE

EVENTS_CTE = """
ev AS (
  SELECT DISTINCT event_id, kind, timezone('UTC', "timestamp") AS timestamp, model, mae, rmse,
         service_id, cpu_utilization, memory_utilization, cost_savings
  FROM monitor_events)
"""

MODEL_DRIFT_ALERTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, 'model_drift' AS type, timestamp, model, mae, rmse
FROM ev WHERE kind = 'model' AND (mae > 0.10 OR rmse > 0.15)
"""

RESOURCE_ALERTS_SQL = f"""
WITH {EVENTS_CTE}
SELECT event_id, 'high_cpu' AS type, timestamp, service_id, cpu_utilization AS cpu
FROM ev WHERE kind = 'deployment' AND cpu_utilization > 0.85
"""

METRIC_LOG_SUMMARY_SQL = f"""
WITH {EVENTS_CTE}
SELECT count(*) AS total_events,
       count(*) FILTER (WHERE kind = 'model') AS model_events,
       count(*) FILTER (WHERE kind = 'deployment') AS deployment_events,
       max(timestamp) AS latest_timestamp,
       (SELECT list(event_id ORDER BY timestamp DESC, event_id DESC)
        FROM (SELECT * FROM ev ORDER BY timestamp DESC, event_id DESC LIMIT 10)) AS last_events
FROM ev
"""

BEST_RUN_SQL = """
SELECT experiment, run_id, value FROM (
  SELECT experiment, run_id, metrics['mae'] AS value,
         row_number() OVER (PARTITION BY experiment ORDER BY metrics['mae'] ASC, run_id ASC) AS rn
  FROM experiment_runs WHERE map_contains(metrics, 'mae'))
WHERE rn = 1
"""

COMPARE_RUNS_SQL = f"""
WITH b AS ({BEST_RUN_SQL})
SELECT r.run_id, coalesce(r.name, r.run_id) AS run_name, r.status, r.params, r.metrics
FROM experiment_runs r WHERE r.run_id IN (SELECT run_id FROM b)
"""

LATEST_MODEL_VERSIONS_SQL = """
WITH last AS (
  SELECT model_name, version, max(changed_at) AS t FROM stage_changes GROUP BY ALL),
now_in AS (
  SELECT DISTINCT s.model_name, s.version FROM stage_changes s
  JOIN last l ON s.model_name = l.model_name AND s.version = l.version AND s.changed_at = l.t
  WHERE s.stage = 'Production')
SELECT model_name, max(version) AS version FROM now_in GROUP BY model_name
"""

SELECT_BEST_MODEL_SQL = """
WITH m AS (
  SELECT CASE WHEN model_name IN ('xgboost', 'lightgbm', 'random_forest') THEN 'tabular'
              WHEN model_name IN ('lstm', 'gru') THEN 'sequence' END AS family,
         model_name, avg(mae) AS mean_mae
  FROM model_performance GROUP BY ALL HAVING family IS NOT NULL),
b AS (
  SELECT family, model_name, mean_mae FROM (
    SELECT *, row_number() OVER (PARTITION BY family ORDER BY mean_mae, model_name) AS rn FROM m)
  WHERE rn = 1)
SELECT * FROM b
UNION ALL
SELECT 'overall', model_name, mean_mae FROM (
  SELECT *, row_number() OVER (ORDER BY mean_mae, CASE WHEN family = 'sequence' THEN 0 ELSE 1 END) AS rn
  FROM b)
WHERE rn = 1
"""

# Kolmogorov-Smirnov statistic via empirical CDFs at every distinct value.
DETECT_DRIFT_SQL = f"""
WITH {CURRENT_READINGS_CTE},
side AS (
  SELECT *, CASE WHEN timestamp >= TIMESTAMP '2024-01-01' AND timestamp < TIMESTAMP '2024-02-01' THEN 1
                 WHEN timestamp >= TIMESTAMP '2024-03-01' AND timestamp < TIMESTAMP '2024-04-01' THEN 0 END AS b
  FROM cur),
long AS (
  SELECT feature, value, b FROM (
    UNPIVOT (SELECT b, cpu_utilization, memory_utilization, network_utilization, cost FROM side WHERE b IS NOT NULL)
    ON cpu_utilization, memory_utilization, network_utilization, cost INTO NAME feature VALUE value)
  WHERE value IS NOT NULL),
n AS (SELECT feature, count(*) FILTER (WHERE b = 1) AS nb, count(*) FILTER (WHERE b = 0) AS nc
      FROM long GROUP BY feature),
v AS (SELECT feature, value, count(*) FILTER (WHERE b = 1) AS wb, count(*) FILTER (WHERE b = 0) AS wc
      FROM long GROUP BY ALL),
cdf AS (
  SELECT feature, value,
         sum(wb) OVER (PARTITION BY feature ORDER BY value) AS cb,
         sum(wc) OVER (PARTITION BY feature ORDER BY value) AS cc
  FROM v),
d AS (
  SELECT n.feature, n.nb AS n_baseline, n.nc AS n_current, max(abs(cb / n.nb - cc / n.nc)) AS statistic
  FROM cdf JOIN n ON cdf.feature = n.feature
  WHERE n.nb > 0 AND n.nc > 0
  GROUP BY ALL),
l AS (SELECT *, statistic * sqrt(n_baseline * n_current / (n_baseline + n_current)) AS lam FROM d),
p AS (
  SELECT feature, n_baseline, n_current, statistic,
         CASE WHEN lam < 0.2 THEN 1.0 ELSE least(greatest(2 * (
           SELECT sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2 * k * k * lam * lam))
           FROM range(1, 101) t(k)), 0.0), 1.0) END AS p_value
  FROM l)
SELECT feature, n_baseline, n_current, statistic, p_value, p_value < 0.05 AS drifted,
       bool_or(p_value < 0.05) OVER () AS any_drift
FROM p
"""
