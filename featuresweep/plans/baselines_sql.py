"""DuckDB SQL reference queries for fold assignment and the count-based models."""

from featuresweep.plans.features_sql import MATRIX_CTES

FOLD_CTES = f"""{MATRIX_CTES},
folded AS (
  SELECT device_id, label, (ntile(5) OVER (PARTITION BY label ORDER BY file_pos) - 1)::INT AS fold
  FROM gender_age_train JOIN class USING (demo_group)),
train_entry AS (
  SELECT device_id, label, fold, block, feature_index
  FROM folded JOIN entry USING (device_id) WHERE split = 'train')"""

_SCORE_EXPR = "avg(ln(least(greatest(coalesce(probability, 0), 1e-15), 1 - 1e-15)))"

_GRID_CTE = """
grid AS (
  SELECT range::INT AS candidate_no, [0.1, 1, 10][range // 4 + 1]::DOUBLE AS alpha,
         [0.03, 0.1, 0.3, 1][range % 4 + 1]::DOUBLE AS weight, 'none' AS dropped_block
  FROM range(12))"""

_FOLD_FITS = "SELECT DISTINCT fold, fold AS outer_fold FROM folded"
# Test devices are assigned fold -1 so that their model is fitted on all training rows.
_FOLD_AND_FINAL_FITS = f"{_FOLD_FITS} UNION ALL SELECT -1, -1"


def _build_naive_bayes_ctes(
    grid_cte: str, fits_query: str, evidence_expr: str = "weight * evidence"
) -> str:
    """Build the CTEs that compute each fit's ``posterior``, ``fold_score`` and ``prediction``."""
    return f"""WITH {FOLD_CTES}, {grid_cte},
fit AS ({fits_query}),
smoothing AS (SELECT DISTINCT alpha, dropped_block FROM grid),
prior AS (
  SELECT fit.fold, outer_fold, label, ln(count(*)) AS log_prior
  FROM fit JOIN folded ON folded.fold NOT IN (fit.fold, outer_fold) GROUP BY ALL),
feature_count AS (
  SELECT fit.fold, outer_fold, label, block, feature_index, count(*) AS n
  FROM fit JOIN train_entry e ON e.fold NOT IN (fit.fold, outer_fold) GROUP BY ALL),
model AS (
  SELECT *, alpha * (SELECT sum(width) FROM layout WHERE block <> dropped_block) + (
    SELECT coalesce(sum(n), 0) FROM feature_count c
    WHERE (c.fold, c.outer_fold, c.label) = (prior.fold, prior.outer_fold, prior.label)
      AND block <> dropped_block) AS total
  FROM prior, smoothing),
scored AS (
  SELECT 'train' AS split, device_id, fold FROM folded
  UNION ALL SELECT 'test', device_id, -1 FROM gender_age_test),
term AS (
  SELECT device_id, fold, outer_fold, alpha, dropped_block, label, log_prior, block,
         if(block <> dropped_block, ln((coalesce(n, 0) + alpha) / total), 0) AS log_t
  FROM scored JOIN model USING (fold) LEFT JOIN entry USING (split, device_id)
  LEFT JOIN feature_count USING (fold, outer_fold, label, block, feature_index)),
likelihood AS (
  SELECT * EXCLUDE (block, log_t), sum(log_t) AS evidence,
         sum(if(block = 'app', log_t, 0)) AS of_app,
         sum(if(block = 'label', log_t, 0)) AS of_label,
         sum(if(block IN ('brand', 'model'), log_t, 0)) AS of_phone,
         sum(if(block IN ('category', 'word'), log_t, 0)) AS of_text,
         sum(if(block IN ('weekday', 'hour', 'slot'), log_t, 0)) AS of_time
  FROM term GROUP BY ALL),
odds AS (
  SELECT device_id, fold, outer_fold, candidate_no, label,
         exp(logit - max(logit) OVER (PARTITION BY device_id, fold, outer_fold, candidate_no)) AS o
  FROM (SELECT *, log_prior + {evidence_expr} AS logit
        FROM likelihood JOIN grid USING (alpha, dropped_block))),
posterior AS (
  SELECT *, o / sum(o) OVER (PARTITION BY device_id, fold, outer_fold, candidate_no) AS probability
  FROM odds),
fold_score AS (
  SELECT candidate_no, fold, outer_fold, count(*) AS n_rows, {_SCORE_EXPR} AS score
  FROM (SELECT device_id, fold, outer_fold, candidate_no,
               max(probability) FILTER (posterior.label = folded.label) AS probability
        FROM posterior JOIN folded USING (device_id, fold) GROUP BY ALL)
  GROUP BY ALL),
prediction AS (
  SELECT device_id, candidate_no, min(demo_group) AS predicted_group,
         arg_min(probability, demo_group) AS probability
  FROM (SELECT * FROM posterior JOIN class USING (label) WHERE fold = -1
        QUALIFY probability >= max(probability) OVER (PARTITION BY device_id, candidate_no) - 1e-9)
  GROUP BY ALL)"""


NAIVE_BAYES_CTES = _build_naive_bayes_ctes(_GRID_CTE, _FOLD_AND_FINAL_FITS)

STRATIFIED_FOLDS = f"WITH {FOLD_CTES} SELECT * FROM folded"

PRIOR_BASELINE_CV = f"""WITH {FOLD_CTES}
SELECT fold, count(*) AS n_rows, {_SCORE_EXPR} AS score
FROM (
  SELECT fold, (count(*) OVER (PARTITION BY label) - count(*) OVER (PARTITION BY label, fold))
               / nullif(count(*) OVER () - count(*) OVER (PARTITION BY fold), 0) AS probability
  FROM folded)
GROUP BY fold
"""

BAYES_SWEEP = f"""{_build_naive_bayes_ctes(_GRID_CTE, _FOLD_FITS)}
SELECT candidate_no, fold, alpha, weight, n_rows, score
FROM fold_score JOIN grid USING (candidate_no)
"""

BAYES_REFIT_PREDICT = f"""{NAIVE_BAYES_CTES}
SELECT * FROM prediction WHERE candidate_no = (
  SELECT candidate_no FROM fold_score GROUP BY candidate_no
  QUALIFY avg(score) >= max(avg(score)) OVER () - 1e-9 ORDER BY candidate_no LIMIT 1)
"""

_POWERS = ("app", "label", "phone", "text", "time")
_POWER_COLUMNS = ", ".join(
    f"[0, 0.03, 0.1, 0.3, 1][range // {5 ** (4 - index)} % 5 + 1]::DOUBLE AS w_{name}"
    for index, name in enumerate(_POWERS)
)
_WIDE_GRID_CTE = f"""
grid AS (
  SELECT range::INT AS candidate_no, 1::DOUBLE AS alpha, 'none' AS dropped_block, {_POWER_COLUMNS}
  FROM range(3125))"""

WIDE_GRID_SWEEP = f"""
{_build_naive_bayes_ctes(_WIDE_GRID_CTE, _FOLD_FITS, " + ".join(f"w_{name} * of_{name}" for name in _POWERS))}
SELECT candidate_no, w_app, w_label, w_phone, w_text, w_time, avg(score) AS mean_score,
       stddev_pop(score) AS std_score
FROM fold_score JOIN grid USING (candidate_no) GROUP BY ALL
"""

_ABLATION_GRID_CTE = """
grid AS (
  SELECT row_number() OVER (ORDER BY block) AS candidate_no, 0.1::DOUBLE AS alpha,
         0.1::DOUBLE AS weight, block AS dropped_block, (sum(width) OVER () - width)::BIGINT AS kept
  FROM (SELECT block, width FROM layout UNION ALL SELECT 'none', 0))"""

BLOCK_ABLATION = f"""{_build_naive_bayes_ctes(_ABLATION_GRID_CTE, _FOLD_FITS)}
SELECT *, mean_score - max(mean_score) FILTER (dropped_block = 'none') OVER () AS change
FROM (SELECT dropped_block, kept AS width, avg(score) AS mean_score
      FROM grid LEFT JOIN fold_score USING (candidate_no) GROUP BY ALL)
"""

_NESTED_FITS = f"SELECT a.fold, b.outer_fold FROM ({_FOLD_FITS}) a, ({_FOLD_FITS}) b"

NESTED_CV = f"""{_build_naive_bayes_ctes(_GRID_CTE, _NESTED_FITS)},
near_best AS (
  SELECT outer_fold, candidate_no, avg(score) AS inner_score
  FROM fold_score WHERE fold <> outer_fold GROUP BY outer_fold, candidate_no
  QUALIFY avg(score) >= max(avg(score)) OVER (PARTITION BY outer_fold) - 1e-9)
SELECT fold, candidate_no, n_rows, inner_score, score AS outer_score
FROM near_best JOIN fold_score USING (outer_fold, candidate_no) WHERE fold = outer_fold
QUALIFY candidate_no = min(candidate_no) OVER (PARTITION BY fold)
"""
