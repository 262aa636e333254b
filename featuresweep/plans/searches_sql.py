"""DuckDB SQL reference queries for the jobs that process hyperparameter search records."""

LATEST_VALID_FITS_CTE = """
counted AS (
  SELECT * FROM fit_log WHERE isfinite(score)
  QUALIFY row_number() OVER (PARTITION BY run_id, candidate_no, fold ORDER BY fit_id DESC) = 1)"""

_SEARCH_CTES = f"""WITH RECURSIVE
grid AS (
  SELECT * FROM (SELECT run_id, unnest(grids) AS entries,
                        generate_subscripts(grids, 1) - 1 AS grid_no FROM search_spaces)
  WHERE entries IS NOT NULL),
last_entry AS (
  SELECT run_id, grid_no, entry.param AS param, entry.choices AS options
  FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM grid)
  WHERE entry.param IS NOT NULL
  QUALIFY place = max(place) OVER (PARTITION BY run_id, grid_no, entry.param)),
offered AS (
  SELECT *, unnest(options) AS choice, generate_subscripts(options, 1) AS place
  FROM (SELECT *, rank() OVER (PARTITION BY run_id, grid_no ORDER BY param) AS step
        FROM last_entry)),
chosen AS (
  SELECT run_id, grid_no, []::BIGINT[] AS places,
         []::STRUCT(param VARCHAR, choice VARCHAR)[] AS choices
  FROM grid
  UNION ALL
  SELECT run_id, grid_no, list_append(places, place),
         list_append(choices, {{'param': param, 'choice': choice}})
  FROM chosen JOIN offered USING (run_id, grid_no) WHERE step = len(places) + 1),
candidate AS (
  SELECT run_id,
    (row_number() OVER (PARTITION BY run_id ORDER BY grid_no, places) - 1)::INT AS candidate_no,
    grid_no::INT AS grid_no, choices,
    coalesce(array_to_string([c.param || '=' || coalesce(c.choice, 'None') FOR c IN choices], ', '),
             '') AS params
  FROM chosen
  WHERE len(places) = (SELECT count(*) FROM last_entry e
                       WHERE e.run_id = chosen.run_id AND e.grid_no = chosen.grid_no)),
{LATEST_VALID_FITS_CTE},
complete AS (
  SELECT run_id, metric, candidate_no, params, choices, n_folds, avg(score) AS mean_score,
         stddev_pop(score) AS std_score
  FROM candidate JOIN search_spaces USING (run_id) JOIN counted USING (run_id, candidate_no)
  WHERE fold BETWEEN 0 AND n_folds - 1 GROUP BY ALL HAVING count(*) = n_folds),
winner AS (
  SELECT * FROM (
    SELECT *, count(*) OVER (PARTITION BY run_id) AS complete_candidates FROM complete
    QUALIFY mean_score >= max(mean_score) OVER (PARTITION BY run_id) - 1e-9)
  QUALIFY candidate_no = min(candidate_no) OVER (PARTITION BY run_id))"""

PARAM_GRID = (
    f"{_SEARCH_CTES} SELECT run_id, candidate_no, grid_no, params FROM candidate"
)

CV_SUMMARY = f"""WITH {LATEST_VALID_FITS_CTE}
SELECT run_id, candidate_no, count(*)::INT AS folds, avg(score) AS mean_score,
       stddev_pop(score) AS std_score,
       sum(score * n_rows) FILTER (n_rows > 0) / sum(n_rows) FILTER (n_rows > 0) AS weighted_score
FROM counted GROUP BY ALL
"""

BEST_CANDIDATE = f"""{_SEARCH_CTES}
SELECT run_id, metric, candidate_no, params, mean_score, complete_candidates FROM winner
"""

WRITE_SWEEP_REPORT = rf"""{_SEARCH_CTES}
SELECT run_id, line_no::INT AS line_no, regexp_replace(line, '[\r\n]', ' ', 'g') AS line FROM (
  SELECT run_id, 0 AS line_no, 'metric =  ' || metric AS line FROM search_spaces
  UNION ALL
  SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY candidate_no),
         printf('mean: %.5f, std: %.5f, params: {{%s}}', mean_score, std_score, params)
  FROM complete)
"""

LOG_RUN_METRICS = f"""{_SEARCH_CTES}
SELECT run_id, 'score' AS kind, metric AS name, mean_score AS score, NULL AS param_value FROM winner
UNION ALL
SELECT run_id, 'param', c.param, NULL, c.choice FROM (SELECT run_id, unnest(choices) c FROM winner)
"""

PENDING_FITS = f"""{_SEARCH_CTES}
SELECT run_id, candidate_no, fold, params, count(DISTINCT fit_id) AS failed_attempts
FROM (SELECT *, unnest(range(n_folds))::INT AS fold
      FROM candidate JOIN search_spaces USING (run_id))
ANTI JOIN counted USING (run_id, candidate_no, fold)
LEFT JOIN fit_log USING (run_id, candidate_no, fold) GROUP BY ALL
"""

PARAM_EFFECTS = f"""{_SEARCH_CTES}
SELECT run_id, c.param AS param, coalesce(c.choice, 'None') AS choice, count(*) AS candidates,
       avg(score) AS mean_score, max(score) AS best_score
FROM (SELECT run_id, mean_score AS score, unnest(choices) c FROM complete) GROUP BY ALL
"""
