"""DuckDB SQL reference queries that fully recompute the incremental jobs' expected output."""

from featuresweep.plans.ingest_sql import PARSED_LINE_CTES

INCREMENTAL_FEATURE_REFRESH = """
SELECT device_id, app_id, count(DISTINCT event_id) AS events, min(received_at::DATE) AS first_day,
       max(received_at::DATE) AS last_day, count(DISTINCT received_at::DATE) AS days
FROM app_events JOIN device_events USING (event_id)
WHERE device_id IS NOT NULL AND app_id IS NOT NULL GROUP BY ALL
"""

EXTEND_APP_VOCABULARY = """
SELECT app_id, row_number() OVER (ORDER BY first_day, app_id) - 1 AS code, first_day
FROM (SELECT app_id, min(received_at::DATE) AS first_day
      FROM app_events JOIN device_events USING (event_id) WHERE app_id IS NOT NULL GROUP BY app_id)
"""

MERGE_EVENT_FEED = f"""WITH {PARSED_LINE_CTES},
fed AS (SELECT * FROM good_line QUALIFY line_id = max(line_id) OVER (PARTITION BY event_id))
SELECT event_id,
  CASE WHEN line_id IS NULL THEN stored.device_id ELSE fed.device_id END AS device_id,
  CASE WHEN line_id IS NULL THEN stored.event_time ELSE fed.event_time END AS event_time,
  CASE WHEN received_at IS NULL THEN 'inserted'
       WHEN line_id IS NOT NULL AND (stored.device_id IS DISTINCT FROM fed.device_id
                                     OR stored.event_time IS DISTINCT FROM fed.event_time)
       THEN 'updated' ELSE 'kept' END AS origin,
  line_id
FROM device_events AS stored FULL JOIN fed USING (event_id)
"""
