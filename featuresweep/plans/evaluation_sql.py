"""DuckDB SQL reference queries for the evaluation jobs."""

_SCORE_CTES = """WITH
checked AS (
  SELECT *, coalesce(true_class BETWEEN 0 AND len(probs) - 1
                     AND len([p FOR p IN probs IF p BETWEEN 0 AND 1]) = len(probs), false) AS ok
  FROM (SELECT DISTINCT * FROM holdout_predictions)),
usable AS (
  SELECT *, ln(least(greatest(probs[true_class + 1], 1e-15), 1 - 1e-15)) AS log_p,
         (list_position(probs, list_max(probs)) - 1)::INT AS predicted_class,
         list_avg([pow(p - (i = true_class + 1)::INT, 2) FOR p, i IN probs]) AS error
  FROM checked WHERE ok),
class_row AS (
  SELECT sweep, candidate_no, fold, true_class, unnest(probs) AS p,
         (generate_subscripts(probs, 1) - 1)::INT AS class_no
  FROM usable),
ranked AS (
  SELECT *, (rank() OVER by_p + count(*) OVER by_p) / 2 AS mid_rank FROM class_row
  WINDOW by_p AS (PARTITION BY sweep, candidate_no, fold, class_no ORDER BY p)),
class_auc AS (
  SELECT sweep, candidate_no, fold, class_no,
         count(*) FILTER (true_class = class_no) AS positives,
         count(*) FILTER (true_class <> class_no) AS negatives,
         (sum(mid_rank) FILTER (true_class = class_no) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
  FROM ranked GROUP BY sweep, candidate_no, fold, class_no)"""

FOLD_LOG_LOSS = f"""{_SCORE_CTES}
SELECT sweep, candidate_no, fold, count(log_p) AS n_rows, count(*) - count(log_p) AS skipped,
       avg(log_p) AS score
FROM checked LEFT JOIN usable USING (device_id, sweep, candidate_no, fold) GROUP BY ALL
"""

FOLD_ACCURACY = f"""{_SCORE_CTES}
SELECT sweep, candidate_no, fold, count(*) AS n_rows,
       count(*) FILTER (predicted_class = true_class) AS correct, correct / n_rows AS accuracy
FROM usable GROUP BY sweep, candidate_no, fold
"""

FOLD_AUC = f"{_SCORE_CTES} SELECT * FROM class_auc"

FOLD_RMSE = f"""{_SCORE_CTES}
SELECT sweep, candidate_no, fold, count(*) AS n_rows, sqrt(avg(error)) AS rmse
FROM usable GROUP BY ALL
"""

BEST_BY_METRIC = f"""{_SCORE_CTES},
fold_score AS (
  SELECT sweep, candidate_no, fold, unnest(['neg_log_loss', 'accuracy', 'neg_rmse']) AS metric,
         unnest([avg(log_p), avg((predicted_class = true_class)::INT), -sqrt(avg(error))]) AS score
  FROM usable GROUP BY sweep, candidate_no, fold
  UNION ALL SELECT sweep, candidate_no, fold, 'auc', avg(auc) FROM class_auc GROUP BY ALL),
near_best AS (
  SELECT sweep, metric, candidate_no, avg(score) AS mean_score, stddev_pop(score) AS std_score
  FROM fold_score GROUP BY sweep, metric, candidate_no
  QUALIFY avg(score) >= max(avg(score)) OVER (PARTITION BY sweep, metric) - 1e-9)
SELECT * FROM near_best QUALIFY candidate_no = min(candidate_no) OVER (PARTITION BY sweep, metric)
"""

CONFUSION_MATRIX = f"""{_SCORE_CTES}
SELECT sweep, candidate_no, true_class, predicted_class, count(*) AS n_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY sweep, candidate_no, true_class) AS share
FROM usable GROUP BY sweep, candidate_no, true_class, predicted_class
"""

LOG_LOSS_BY_SEGMENT = f"""{_SCORE_CTES}
SELECT sweep, candidate_no, phone_brand, has_events, count(*) AS n_rows, avg(log_p) AS score
FROM (
  SELECT *,
    coalesce((SELECT phone_brand FROM phone_brand_device_model p
              WHERE p.device_id = usable.device_id ORDER BY file_pos LIMIT 1), '') AS phone_brand,
    EXISTS (SELECT 1 FROM device_events e WHERE e.device_id = usable.device_id) AS has_events
  FROM usable)
GROUP BY ALL
"""
