"""DuckDB SQL reference query for the root splits of the first boosting round."""

from featuresweep.plans.baselines_sql import FOLD_CTES

BOOSTED_ROOT_SPLITS = f"""WITH {FOLD_CTES},
split AS (
  SELECT class.label, feature_index, count(*) AS present_rows,
         count(*) FILTER (train_entry.label = class.label) AS present_in_class,
         devices AS in_class, (SELECT count(*) FROM folded) AS everyone,
         (SELECT count(*) FROM class) AS k
  FROM train_entry, class GROUP BY class.label, feature_index, devices),
side AS (
  SELECT *, n / k - m AS g, 2 * n * (k - 1) / (k * k) AS h, sign(g) * greatest(abs(g) - 1, 0) AS t
  FROM (SELECT *, unnest(['present', 'absent', 'root']) AS side,
               unnest([present_rows, everyone - present_rows, everyone]) AS n,
               unnest([present_in_class, in_class - present_in_class, in_class]) AS m
        FROM split))
SELECT label, feature_index, present_rows, present_in_class,
       sum(if(side = 'root', -1, 1) * t * t / (h + 1)) AS gain,
       max(-0.1 * t / (h + 1)) FILTER (side = 'present') AS present_leaf,
       max(-0.1 * t / (h + 1)) FILTER (side = 'absent') AS absent_leaf
FROM side GROUP BY ALL HAVING gain > 1e-6 AND min(h) >= 1
"""
