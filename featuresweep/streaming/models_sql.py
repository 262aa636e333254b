"""DuckDB batch queries that compute the expected output of the model streaming jobs."""

from featuresweep.plans.baselines_sql import NAIVE_BAYES_CTES
from featuresweep.plans.searches_sql import LATEST_VALID_FITS_CTE

STREAM_SWEEP_LEADERBOARD = f"""WITH {LATEST_VALID_FITS_CTE},
progress AS (
  SELECT run_id, count(DISTINCT fit_id) AS attempts,
         count(DISTINCT fit_id) FILTER (isfinite(score) IS NOT TRUE) AS failures
  FROM fit_log JOIN search_spaces USING (run_id) GROUP BY run_id),
complete AS (
  SELECT run_id, candidate_no, avg(score) AS mean_score
  FROM counted JOIN search_spaces USING (run_id) WHERE fold BETWEEN 0 AND n_folds - 1
  GROUP BY run_id, candidate_no, n_folds HAVING count(*) = n_folds),
near_best AS (
  SELECT *, count(*) OVER (PARTITION BY run_id) AS candidates FROM complete
  QUALIFY mean_score >= max(mean_score) OVER (PARTITION BY run_id) - 1e-9)
SELECT run_id, attempts, failures, coalesce(max(candidates), 0) AS complete_candidates,
       min(candidate_no) AS best_candidate_no, arg_min(mean_score, candidate_no) AS best_score
FROM progress LEFT JOIN near_best USING (run_id) GROUP BY ALL
"""

STREAM_SCORE_DEVICES = f"""{NAIVE_BAYES_CTES}
SELECT device_id, predicted_group, probability,
       (SELECT count(*) FROM entry
        WHERE split = 'test' AND entry.device_id = prediction.device_id)::INT AS features
FROM prediction JOIN grid USING (candidate_no) WHERE alpha = 0.1 AND weight = 0.1
"""
