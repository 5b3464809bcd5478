"""Reference SQL for the dashboard tables and scaling advice, in DuckDB's dialect."""

from fleetscope.operators.evaluation_sql import SCORED_CTE

FLEET_KPIS_SQL = f"""
WITH {SCORED_CTE}
SELECT avg(cpu_utilization) AS avg_cpu, avg(memory_utilization) AS avg_memory,
       avg(cpu_utilization - predicted_cpu) AS cpu_bias,
       avg(abs(cpu_utilization - predicted_cpu)) AS mae_cpu,
       sum(cost) AS total_cost, 0.18 * sum(cost) AS estimated_savings
FROM scored
"""

ACTUAL_VS_PREDICTED_SERIES_SQL = f"""
WITH {SCORED_CTE}
SELECT timestamp, count(*) AS rows, avg(cpu_utilization) AS avg_actual_cpu,
       avg(predicted_cpu) AS avg_predicted_cpu
FROM scored GROUP BY timestamp
"""

COST_BY_SERVICE_SQL = f"""
WITH {SCORED_CTE}
SELECT service_id, avg(cpu_utilization) AS avg_cpu, sum(cost) AS total_cost
FROM scored GROUP BY service_id
"""

SERVICE_ERRORS_SQL = f"""
WITH {SCORED_CTE}
SELECT service_id, count(abs(cpu_utilization - predicted_cpu)) AS n,
       avg(abs(cpu_utilization - predicted_cpu)) AS cpu_mae,
       sqrt(avg((cpu_utilization - predicted_cpu) ^ 2)) AS cpu_rmse,
       max(abs(cpu_utilization - predicted_cpu)) AS cpu_max_error,
       avg(abs(memory_utilization - predicted_memory)) AS memory_mae
FROM scored GROUP BY service_id
"""

SCALING_RECOMMENDATIONS_SQL = f"""
WITH {SCORED_CTE},
g AS (
  SELECT service_id, max(predicted_cpu) AS mx, count(*) FILTER (WHERE predicted_cpu < 0.3) AS low,
         count(*) AS n
  FROM scored GROUP BY service_id)
SELECT service_id,
       CASE WHEN mx > 0.8 THEN 'SCALE UP' ELSE 'SCALE DOWN' END AS action,
       CASE WHEN mx > 0.8 THEN 0.95 ELSE 0.87 END AS confidence,
       CASE WHEN mx > 0.8 THEN 'High CPU predicted' ELSE 'Low CPU predicted' END AS reason
FROM g WHERE mx > 0.8 OR 2 * low > n
"""

WRITE_RECOMMENDATIONS_SQL = f"""
WITH {SCORED_CTE},
g AS (
  SELECT service_id, CAST(timestamp AS DATE) AS day, max(predicted_cpu) AS mx,
         count(*) FILTER (WHERE predicted_cpu < 0.3) AS low, count(*) AS n, sum(cost) AS c
  FROM scored GROUP BY ALL)
SELECT service_id, day,
       CASE WHEN mx > 0.8 THEN 'SCALE UP' ELSE 'SCALE DOWN' END AS action_type,
       CAST(CASE WHEN mx > 0.8 THEN 1 ELSE 3 END AS INTEGER) AS priority,
       0.18 * c AS estimated_cost_savings
FROM g WHERE mx > 0.8 OR 2 * low > n
"""
