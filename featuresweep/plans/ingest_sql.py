"""DuckDB SQL reference queries for the ingest jobs, except the archive jobs (SQL cannot unzip)."""

from featuresweep.plans.features_sql import CLEANED_CATEGORY_EXPR, LINK_CTES

PARSED_LINE_CTES = r"""
line_cells AS (
  SELECT line_id, line_text,
         [CASE WHEN trim(cell, ' ') NOT IN ('', 'NA', 'N/A', 'NULL', 'NaN') THEN trim(cell, ' ') END
          FOR cell IN string_split(line_text, ',')] AS cells
  FROM event_lines),
line_values AS (
  SELECT *,
    if(regexp_full_match(cells[1], '-?[0-9]+'), try_cast(cells[1] AS BIGINT), NULL) AS event_id,
    if(regexp_full_match(cells[2], '-?[0-9]+'), try_cast(cells[2] AS BIGINT), NULL) AS device_id,
    try_strptime(cells[3], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y/%m/%d %H:%M:%S',
                            '%m/%d/%Y %H:%M']) AS event_time
  FROM line_cells),
line_status AS (
  SELECT *, CASE
    WHEN coalesce(trim(line_text, ' '), '') = '' THEN 'blank'
    WHEN cells[1] = 'event_id' THEN 'header'
    WHEN len(cells) <> 3 THEN 'field_count'
    WHEN event_id IS NULL OR (cells[2] IS NOT NULL AND device_id IS NULL) THEN 'bad_id'
    WHEN cells[3] IS NULL OR year(event_time) >= 1 AND cells[3] IN (
      strftime(event_time, '%Y-%m-%d %H:%M:%S'), strftime(event_time, '%Y-%m-%dT%H:%M:%S'),
      strftime(event_time, '%Y/%m/%d %H:%M:%S'), strftime(event_time, '%m/%d/%Y %H:%M')) THEN 'ok'
    ELSE 'bad_time' END AS status
  FROM line_values),
good_line AS (
  SELECT line_id, event_id, device_id, event_time FROM line_status WHERE status = 'ok')"""

PARSE_EVENT_LINES = f"""WITH {PARSED_LINE_CTES}
SELECT * FROM (SELECT line_id, status FROM line_status) LEFT JOIN good_line USING (line_id)
"""

VALIDATE_INPUTS = """
SELECT 'train_no_group' AS check_name, count(*) AS total_rows,
       count(*) FILTER (demo_group IS NULL) AS bad_rows
FROM gender_age_train
UNION ALL SELECT 'train_also_test', count(*),
  count(*) FILTER (device_id IN (SELECT device_id FROM gender_age_test))
FROM gender_age_train
UNION ALL SELECT 'train_no_phone', count(*),
  count(*) - count(*) FILTER (device_id IN (SELECT device_id FROM phone_brand_device_model))
FROM gender_age_train
UNION ALL SELECT 'test_no_phone', count(*),
  count(*) - count(*) FILTER (device_id IN (SELECT device_id FROM phone_brand_device_model))
FROM gender_age_test
UNION ALL SELECT 'phone_repeated', count(*), count(device_id) - count(DISTINCT device_id)
FROM phone_brand_device_model
UNION ALL SELECT 'event_no_device', count(*), count(*) - count(device_id) FROM device_events
UNION ALL SELECT 'event_no_time', count(*), count(*) - count(event_time) FROM device_events
UNION ALL SELECT 'event_outside_cohorts', count(*), count(device_id) - count(*) FILTER (
  device_id IN (SELECT device_id FROM gender_age_train UNION SELECT device_id FROM gender_age_test))
FROM device_events
UNION ALL SELECT 'app_event_orphan', count(*),
  count(*) - count(*) FILTER (event_id IN (SELECT event_id FROM device_events))
FROM app_events
UNION ALL SELECT 'app_event_unlabelled', count(*),
  count(*) - count(*) FILTER (app_id IN (SELECT app_id FROM app_labels WHERE label_id IS NOT NULL))
FROM app_events
UNION ALL SELECT 'label_no_category', count(*),
  count(*) - count(*) FILTER (label_id IN (SELECT label_id FROM label_categories))
FROM app_labels
"""

FIRST_PHONE_PER_DEVICE = f"""WITH {LINK_CTES}
SELECT device_id, phone.file_pos, phone.phone_brand, phone.device_model, count(*) AS reports,
       bool_or(report.phone_brand IS DISTINCT FROM phone.phone_brand
               OR report.device_model IS DISTINCT FROM phone.device_model) AS conflicting
FROM phone JOIN phone_brand_device_model AS report USING (device_id) GROUP BY ALL
"""

EVENT_CALENDAR = """
SELECT event_id, device_id, event_time, (isodow(event_time) - 1)::INT AS weekday,
       hour(event_time)::INT AS hour, (isodow(event_time) - 1) || '_' || hour(event_time) AS slot
FROM device_events
"""

CLEAN_CATEGORIES = f"SELECT label_id, category, {CLEANED_CATEGORY_EXPR} AS cleaned FROM label_categories"
