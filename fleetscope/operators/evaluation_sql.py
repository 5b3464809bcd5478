"""Reference SQL for evaluation, imbalance and split operators, in DuckDB's dialect."""

from fleetscope.operators.reports_sql import CURRENT_PREDICTIONS_CTE, CURRENT_READINGS_CTE

SCORED_CTE = f"""{CURRENT_READINGS_CTE}, {CURRENT_PREDICTIONS_CTE},
scored AS (
  SELECT r.*, p.predicted_cpu, p.predicted_memory, p.predicted_network, p.model_version
  FROM cur r JOIN cp p
    ON r.timestamp = p.timestamp AND r.service_id = p.service_id AND r.cluster_id = p.cluster_id)
"""

FLAGGED_CTE = """
flagged AS (
  SELECT scale_event AS label, CASE WHEN predicted_cpu > 0.8 THEN 1 ELSE 0 END AS prediction,
         predicted_cpu AS score
  FROM scored WHERE scale_event IS NOT NULL AND predicted_cpu IS NOT NULL)
"""

# Exact AUC: every positive-negative pair, ties counting one half.
AUC_CTE = """
auc AS (
  SELECT CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label <> 1) > 0
    THEN (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END)
          FROM flagged p JOIN flagged n ON p.label = 1 AND n.label <> 1)
         / (count(*) FILTER (WHERE label = 1) * count(*) FILTER (WHERE label <> 1)) END AS v
  FROM flagged)
"""

REGRESSION_METRICS_SQL = f"""
WITH {SCORED_CTE},
long AS (
  SELECT 'cpu' AS metric, cpu_utilization AS y, predicted_cpu AS p FROM scored
  UNION ALL SELECT 'memory', memory_utilization, predicted_memory FROM scored
  UNION ALL SELECT 'network', network_utilization, predicted_network FROM scored),
m AS (SELECT unnest(['cpu', 'memory', 'network']) AS metric)
SELECT m.metric, count(l.y) AS n, avg(abs(l.y - l.p)) AS mae, sqrt(avg((l.y - l.p) ^ 2)) AS rmse,
       100 * avg(abs((l.y - l.p) / (l.y + 1e-6))) AS mape
FROM m LEFT JOIN long l ON l.metric = m.metric AND l.y IS NOT NULL AND l.p IS NOT NULL
GROUP BY m.metric
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH {SCORED_CTE}, {FLAGGED_CTE}, {AUC_CTE},
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn
  FROM flagged)
SELECT n, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       (SELECT v FROM auc) AS auc_roc
FROM c
"""

IMBALANCED_METRICS_SQL = f"""
WITH {SCORED_CTE}, {FLAGGED_CTE}, {AUC_CTE},
c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn,
         count(*) FILTER (WHERE label <> 1 AND prediction <> 1) AS tn
  FROM flagged),
r AS (
  SELECT *,
         CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS rec,
         CASE WHEN tn + fp = 0 THEN 0.0 ELSE tn / (tn + fp) END AS spec,
         CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS prec
  FROM c)
SELECT tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn = 0 THEN 0.0 ELSE (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       (rec + spec) / 2 AS balanced_accuracy, prec AS precision, rec AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1,
       spec AS specificity, rec AS sensitivity, (SELECT v FROM auc) AS roc_auc
FROM r
"""

FOCAL_LOSS_SQL = f"""
WITH {SCORED_CTE},
p AS (
  SELECT scale_event AS y, least(greatest(predicted_cpu, 1e-6), 1 - 1e-6) AS p
  FROM scored WHERE scale_event IS NOT NULL AND predicted_cpu IS NOT NULL),
t AS (SELECT CASE WHEN y = 1 THEN p ELSE 1 - p END AS pt FROM p)
SELECT count(*) AS n, avg(0.25 * pow(1 - pt, 2) * (-ln(pt))) AS focal_loss FROM t
"""

LABELLED_CTE = f"""{CURRENT_READINGS_CTE},
lab AS (
  SELECT timestamp, service_id, cluster_id, CAST(scale_event AS INTEGER) AS label FROM cur
  WHERE cpu_utilization IS NOT NULL AND memory_utilization IS NOT NULL
    AND network_utilization IS NOT NULL AND scale_event IS NOT NULL)
"""

CLASS_WEIGHTS_SQL = f"""
WITH {LABELLED_CTE},
c AS (SELECT label, count(*) AS n_c FROM lab GROUP BY label),
w AS (
  SELECT label,
         sum(n_c) OVER () / (count(*) OVER () * n_c) AS balanced,
         (1.0 / n_c) / sum(1.0 / n_c) OVER () AS inverse_frequency,
         (1.0 / ln(n_c + 1)) / sum(1.0 / ln(n_c + 1)) OVER () AS log
  FROM c)
SELECT 'balanced' AS method, label, balanced AS weight FROM w
UNION ALL SELECT 'inverse_frequency', label, inverse_frequency FROM w
UNION ALL SELECT 'log', label, log FROM w
"""

SAMPLE_WEIGHTS_SQL = f"""
WITH {LABELLED_CTE},
c AS (SELECT label, count(*) AS n_c FROM lab GROUP BY label),
w AS (SELECT label, sum(n_c) OVER () / (count(*) OVER () * n_c) AS weight FROM c)
SELECT lab.timestamp, lab.service_id, lab.cluster_id, lab.label, w.weight
FROM lab JOIN w ON lab.label = w.label
"""

ORDERED_SPLIT_SQL = f"""
WITH {CURRENT_READINGS_CTE},
r AS (
  SELECT timestamp, service_id, cluster_id,
         row_number() OVER (PARTITION BY service_id, cluster_id ORDER BY timestamp) AS rn,
         floor(count(*) OVER (PARTITION BY service_id, cluster_id) * 0.8) AS t
  FROM cur)
SELECT timestamp, service_id, cluster_id,
       CASE WHEN rn <= floor(t * 0.9) THEN 'train' WHEN rn <= t THEN 'validation' ELSE 'test' END AS role
FROM r
"""

PEAK_LABEL_SQL = f"""
WITH {CURRENT_READINGS_CTE},
q AS (SELECT quantile_cont(cpu_utilization, 0.75) AS threshold FROM cur)
SELECT timestamp, service_id, cluster_id, threshold,
       CASE WHEN cpu_utilization > threshold THEN 1 ELSE 0 END AS label
FROM cur, q
"""
