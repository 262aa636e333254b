"""DuckDB batch queries that compute the expected output of the event streaming jobs."""

from featuresweep.plans.features_sql import LINK_CTES
from featuresweep.plans.ingest_sql import FIRST_PHONE_PER_DEVICE, PARSED_LINE_CTES

STREAM_EVENT_INGEST = f"""WITH {PARSED_LINE_CTES}
SELECT DISTINCT event_id, device_id, event_time FROM good_line
"""

STREAM_FIRST_PHONE = f"SELECT * EXCLUDE (conflicting) FROM ({FIRST_PHONE_PER_DEVICE})"

STREAM_TIME_FEATURES = f"""WITH {LINK_CTES}
SELECT device_id, count(*) AS events,
       array_to_string(list_sort(list(DISTINCT weekday)), ',') AS weekdays,
       array_to_string(list_sort(list(DISTINCT hour)), ',') AS hours,
       array_to_string(list_sort(list(DISTINCT slot)), ',') AS slots
FROM timed WHERE device_id IS NOT NULL GROUP BY device_id
"""

STREAM_HOURLY_ACTIVITY = """
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS events,
       count(DISTINCT device_id) AS devices,
       count(*) FILTER (received_at > event_time + INTERVAL 1 HOUR) AS late_events
FROM device_events WHERE event_time IS NOT NULL GROUP BY ALL
"""

STREAM_DEVICE_LABELS = """
SELECT device_id, label_id, min(received_at) AS first_received
FROM app_events JOIN device_events USING (event_id) JOIN app_labels USING (app_id)
WHERE device_id IS NOT NULL AND label_id IS NOT NULL GROUP BY ALL
"""
