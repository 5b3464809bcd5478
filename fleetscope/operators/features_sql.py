"""Reference SQL for per-reading features and retrieval, in DuckDB's dialect."""

from fleetscope.operators.reports_sql import CURRENT_READINGS_CTE

SERIES_W = "PARTITION BY service_id, cluster_id ORDER BY timestamp"

FILLED_CTE = f"""
ff AS (
  SELECT timestamp, service_id, cluster_id,
    coalesce(cpu_utilization, last_value(cpu_utilization IGNORE NULLS) OVER ({SERIES_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(cpu_utilization IGNORE NULLS) OVER ({SERIES_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS cpu_utilization,
    coalesce(memory_utilization, last_value(memory_utilization IGNORE NULLS) OVER ({SERIES_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(memory_utilization IGNORE NULLS) OVER ({SERIES_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS memory_utilization,
    coalesce(network_utilization, last_value(network_utilization IGNORE NULLS) OVER ({SERIES_W} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
             first_value(network_utilization IGNORE NULLS) OVER ({SERIES_W} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS network_utilization
  FROM cur),
filled AS (
  SELECT timestamp, service_id, cluster_id,
         coalesce(cpu_utilization, (SELECT avg(cpu_utilization) FROM ff)) AS cpu_utilization,
         coalesce(memory_utilization, (SELECT avg(memory_utilization) FROM ff)) AS memory_utilization,
         coalesce(network_utilization, (SELECT avg(network_utilization) FROM ff)) AS network_utilization
  FROM ff)
"""

FILL_MISSING_SQL = f"""
WITH {CURRENT_READINGS_CTE}, {FILLED_CTE}
SELECT * FROM filled
"""

TEMPORAL_FEATURES_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT timestamp, service_id, cluster_id,
       CAST(hour(timestamp) AS INTEGER) AS hour,
       CAST(isodow(timestamp) - 1 AS INTEGER) AS day_of_week,
       CAST(day(timestamp) AS INTEGER) AS day_of_month,
       CAST(month(timestamp) AS INTEGER) AS month,
       CASE WHEN isodow(timestamp) >= 6 THEN 1 ELSE 0 END AS is_weekend,
       sin(2 * pi() * hour(timestamp) / 24) AS hour_sin,
       cos(2 * pi() * hour(timestamp) / 24) AS hour_cos,
       sin(2 * pi() * (isodow(timestamp) - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow(timestamp) - 1) / 7) AS dow_cos,
       CASE WHEN hour(timestamp) BETWEEN 8 AND 18 THEN 1 ELSE 0 END AS is_peak_hour
FROM cur
"""


def _rolling_select() -> str:
    parts = []
    for m in ("cpu_utilization", "memory_utilization", "network_utilization"):
        for stat, fn in (("mean", "avg"), ("std", "stddev_samp"), ("min", "min"), ("max", "max")):
            for n in (6, 24, 168):
                parts.append(
                    f"{fn}({m}) OVER ({SERIES_W} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
                    f" AS {m}_rolling_{stat}_{n}"
                )
    return ",\n       ".join(parts)


ROLLING_FEATURES_SQL = f"""
WITH {CURRENT_READINGS_CTE}, {FILLED_CTE}
SELECT timestamp, service_id, cluster_id,
       {_rolling_select()}
FROM filled
"""

INTERACTION_FEATURES_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT timestamp, service_id, cluster_id,
       0.5 * cpu_utilization + 0.3 * memory_utilization + 0.2 * network_utilization AS total_utilization,
       cpu_utilization / (memory_utilization + 1e-6) AS cpu_memory_ratio,
       abs(cpu_utilization - memory_utilization) AS util_variance,
       cost / (0.5 * cpu_utilization + 0.3 * memory_utilization + 0.2 * network_utilization + 1e-6) AS cost_per_util
FROM cur
"""

NORMALIZE_FEATURES_SQL = f"""
WITH {CURRENT_READINGS_CTE},
s AS (
  SELECT avg(cpu_utilization) AS mc, coalesce(nullif(stddev_pop(cpu_utilization), 0), 1) AS sc,
         avg(memory_utilization) AS mm, coalesce(nullif(stddev_pop(memory_utilization), 0), 1) AS sm,
         avg(network_utilization) AS mn, coalesce(nullif(stddev_pop(network_utilization), 0), 1) AS sn,
         avg(cost) AS mk, coalesce(nullif(stddev_pop(cost), 0), 1) AS sk
  FROM cur WHERE timestamp < TIMESTAMP '2024-03-11 00:00:00')
SELECT timestamp, service_id, cluster_id,
       (cpu_utilization - mc) / sc AS cpu_z, (memory_utilization - mm) / sm AS memory_z,
       (network_utilization - mn) / sn AS network_z, (cost - mk) / sk AS cost_z
FROM cur, s
"""

CREATE_SEQUENCES_SQL = f"""
WITH {CURRENT_READINGS_CTE},
k AS (SELECT timestamp, service_id, cluster_id, cpu_utilization FROM cur WHERE cpu_utilization IS NOT NULL),
s AS (
  SELECT timestamp, service_id, cluster_id,
         list(cpu_utilization) OVER ({SERIES_W} ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) AS sequence,
         cpu_utilization AS label
  FROM k)
SELECT * FROM s WHERE len(sequence) = 24
"""

ON_DEMAND_FEATURES_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT timestamp, service_id, cluster_id,
       (cpu_utilization + memory_utilization) / 2 AS total_utilization,
       cpu_utilization / (memory_utilization + 0.001) AS cpu_memory_ratio,
       (cpu_utilization - memory_utilization) * (cpu_utilization - memory_utilization) AS utilization_variance,
       1 - (cpu_utilization + memory_utilization) / 2 AS efficiency_score
FROM cur
"""

CLUSTER_FEATURES_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT cluster_id, date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS feature_timestamp,
       count(DISTINCT service_id) AS total_services,
       avg(cpu_utilization) AS avg_cpu, max(cpu_utilization) AS max_cpu,
       avg(memory_utilization) AS avg_memory, max(memory_utilization) AS max_memory,
       avg(1 - (cpu_utilization + memory_utilization) / 2) AS cluster_health_score
FROM cur GROUP BY ALL
"""

TIME_LAG_FEATURES_SQL = f"""
WITH {CURRENT_READINGS_CTE},
h AS (SELECT service_id, cluster_id, date_trunc('hour', timestamp) AS hr,
             avg(cpu_utilization) AS c, avg(memory_utilization) AS m
      FROM cur GROUP BY ALL)
SELECT r.timestamp, r.service_id, r.cluster_id,
       h1.c AS cpu_lag_1h, h2.c AS cpu_lag_2h, h4.c AS cpu_lag_4h, h8.c AS cpu_lag_8h,
       h12.c AS cpu_lag_12h, h24.c AS cpu_lag_24h,
       h1.m AS memory_lag_1h, h2.m AS memory_lag_2h, h4.m AS memory_lag_4h, h8.m AS memory_lag_8h,
       h12.m AS memory_lag_12h, h24.m AS memory_lag_24h
FROM cur r
LEFT JOIN h h1 ON h1.service_id = r.service_id AND h1.cluster_id IS NOT DISTINCT FROM r.cluster_id AND h1.hr = date_trunc('hour', r.timestamp) - INTERVAL 1 HOUR
LEFT JOIN h h2 ON h2.service_id = r.service_id AND h2.cluster_id IS NOT DISTINCT FROM r.cluster_id AND h2.hr = date_trunc('hour', r.timestamp) - INTERVAL 2 HOUR
LEFT JOIN h h4 ON h4.service_id = r.service_id AND h4.cluster_id IS NOT DISTINCT FROM r.cluster_id AND h4.hr = date_trunc('hour', r.timestamp) - INTERVAL 4 HOUR
LEFT JOIN h h8 ON h8.service_id = r.service_id AND h8.cluster_id IS NOT DISTINCT FROM r.cluster_id AND h8.hr = date_trunc('hour', r.timestamp) - INTERVAL 8 HOUR
LEFT JOIN h h12 ON h12.service_id = r.service_id AND h12.cluster_id IS NOT DISTINCT FROM r.cluster_id AND h12.hr = date_trunc('hour', r.timestamp) - INTERVAL 12 HOUR
LEFT JOIN h h24 ON h24.service_id = r.service_id AND h24.cluster_id IS NOT DISTINCT FROM r.cluster_id AND h24.hr = date_trunc('hour', r.timestamp) - INTERVAL 24 HOUR
"""


def _time_window(metric: str, stat: str, micros: int) -> str:
    return (f"{stat}({metric}) OVER (PARTITION BY service_id, cluster_id ORDER BY epoch_us(timestamp) "
            f"RANGE BETWEEN {micros - 1} PRECEDING AND CURRENT ROW)")


_H6, _H24, _D7 = 6 * 3600 * 10**6, 24 * 3600 * 10**6, 7 * 24 * 3600 * 10**6

TIME_ROLLING_FEATURES_SQL = f"""
WITH {CURRENT_READINGS_CTE}
SELECT timestamp, service_id, cluster_id,
       {_time_window("cpu_utilization", "avg", _H6)} AS cpu_mean_6h,
       {_time_window("cpu_utilization", "stddev_samp", _H6)} AS cpu_std_6h,
       {_time_window("cpu_utilization", "min", _H6)} AS cpu_min_6h,
       {_time_window("cpu_utilization", "max", _H6)} AS cpu_max_6h,
       {_time_window("memory_utilization", "avg", _H6)} AS memory_mean_6h,
       {_time_window("memory_utilization", "stddev_samp", _H6)} AS memory_std_6h,
       {_time_window("cpu_utilization", "avg", _H24)} AS cpu_mean_24h,
       {_time_window("cpu_utilization", "stddev_samp", _H24)} AS cpu_std_24h,
       {_time_window("cpu_utilization", "min", _H24)} AS cpu_min_24h,
       {_time_window("cpu_utilization", "max", _H24)} AS cpu_max_24h,
       {_time_window("memory_utilization", "avg", _H24)} AS memory_mean_24h,
       {_time_window("memory_utilization", "stddev_samp", _H24)} AS memory_std_24h,
       {_time_window("cpu_utilization", "avg", _D7)} AS cpu_mean_7d,
       {_time_window("cpu_utilization", "stddev_samp", _D7)} AS cpu_std_7d
FROM cur
"""

POINT_IN_TIME_JOIN_SQL = """
WITH m AS (
  SELECT r.request_id, f.cpu_utilization, f.memory_utilization, f.network_io_mbps, f.disk_io_mbps,
         f.request_latency_ms, f.error_rate,
         row_number() OVER (PARTITION BY r.request_id
                            ORDER BY f.event_timestamp DESC, f.created_timestamp DESC) AS rn
  FROM feature_requests r
  JOIN service_features f
    ON f.service_id = r.service_id
   AND f.event_timestamp BETWEEN r.event_timestamp - INTERVAL 1 DAY AND r.event_timestamp)
SELECT r.request_id, r.service_id, r.cluster_id, timezone('UTC', r.event_timestamp) AS event_timestamp,
       m.cpu_utilization, m.memory_utilization, m.network_io_mbps, m.disk_io_mbps,
       m.request_latency_ms, m.error_rate
FROM feature_requests r LEFT JOIN m ON m.request_id = r.request_id AND m.rn = 1
"""

LATEST_FEATURES_SQL = """
SELECT service_id, timezone('UTC', event_timestamp) AS event_timestamp,
       timezone('UTC', created_timestamp) AS created_timestamp,
       cpu_utilization, memory_utilization, network_io_mbps, disk_io_mbps, request_latency_ms, error_rate
FROM (
  SELECT *, row_number() OVER (PARTITION BY service_id
                               ORDER BY event_timestamp DESC, created_timestamp DESC) AS rn
  FROM service_features
  WHERE event_timestamp BETWEEN TIMESTAMPTZ '2024-04-01 00:00:00+00' - INTERVAL 1 DAY
                            AND TIMESTAMPTZ '2024-04-01 00:00:00+00')
WHERE rn = 1
"""
