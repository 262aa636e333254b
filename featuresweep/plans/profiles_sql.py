"""DuckDB SQL reference queries for the device and group profile jobs."""

from featuresweep.plans.features_sql import LINK_CTES

DEVICE_APP_PAIRS = """
SELECT device_id, app_id, count(DISTINCT event_id) AS events, min(event_time) AS first_seen,
       max(event_time) AS last_seen
FROM app_events JOIN device_events USING (event_id)
WHERE device_id IS NOT NULL AND app_id IS NOT NULL GROUP BY ALL
"""

DEVICE_LABEL_CATEGORIES = f"""WITH {LINK_CTES}
SELECT device_id, label_id, apps, category
FROM device_label LEFT JOIN cleaned USING (label_id) WHERE device_id IS NOT NULL
"""

DEVICE_WORD_SETS = f"""WITH {LINK_CTES}
SELECT device_id, string_agg(word, ' ' ORDER BY word) AS words, count(*)::INT AS word_count
FROM device_word GROUP BY device_id
"""

DEVICE_TIME_SHARES = f"""WITH {LINK_CTES}
SELECT *, events / total AS share FROM (
  SELECT device_id, block, bucket, count(*) AS events,
         (sum(count(*)) OVER (PARTITION BY device_id, block))::BIGINT AS total
  FROM (SELECT device_id, unnest(['weekday', 'hour', 'slot']) AS block,
               unnest([weekday::VARCHAR, hour::VARCHAR, slot]) AS bucket
        FROM timed WHERE device_id IS NOT NULL)
  GROUP BY device_id, block, bucket)
"""

DEVICE_ACTIVITY_PROFILE = f"""WITH {LINK_CTES}
SELECT split, device_id, phone_brand, device_model,
  (SELECT count(*) FROM device_events e WHERE e.device_id = cohort.device_id) AS events,
  (SELECT count(DISTINCT event_time::DATE) FROM device_events e
   WHERE e.device_id = cohort.device_id) AS active_days,
  (SELECT count(*) FROM device_app a WHERE a.device_id = cohort.device_id) AS apps,
  (SELECT count(*) FROM device_label l WHERE l.device_id = cohort.device_id) AS labels
FROM cohort LEFT JOIN phone USING (device_id)
"""

GROUP_TIME_PROFILE = f"""WITH {LINK_CTES},
used AS (
  SELECT demo_group, device_id, weekday, hour,
         count(*) OVER (PARTITION BY device_id) AS device_events,
         count(DISTINCT device_id) OVER (PARTITION BY demo_group) AS group_devices
  FROM timed JOIN gender_age_train USING (device_id) WHERE demo_group IS NOT NULL)
SELECT demo_group, weekday, hour, count(*) AS events, count(DISTINCT device_id) AS devices,
       sum(1 / device_events / group_devices) AS mean_share
FROM used GROUP BY ALL
"""

GROUP_TOP_APPS = f"""WITH {LINK_CTES},
used AS (
  SELECT demo_group, app_id, count(DISTINCT device_id) OVER () AS everyone,
         count(DISTINCT device_id) OVER (PARTITION BY demo_group) AS in_group,
         count(*) OVER (PARTITION BY app_id) AS with_app
  FROM device_app JOIN gender_age_train USING (device_id) WHERE demo_group IS NOT NULL)
SELECT demo_group,
       (row_number() OVER (PARTITION BY demo_group
                           ORDER BY devices * everyone - with_app * in_group DESC, app_id))::INT
         AS app_rank,
       app_id, devices, devices / in_group AS group_share, with_app / everyone AS overall_share
FROM (SELECT *, count(*) AS devices FROM used GROUP BY ALL) QUALIFY app_rank <= 20
"""
