"""DuckDB SQL reference queries for the feature jobs."""

CLEANED_CATEGORY_EXPR = (
    "regexp_replace(replace(lower(coalesce(category, 'nan')), 'game-', 'game '), "
    "'[()_/]', ' ', 'g')"
)

LINK_CTES = f"""
cohort AS (
  SELECT 'train' AS split, device_id, file_pos, demo_group FROM gender_age_train
  UNION ALL SELECT 'test', device_id, file_pos, NULL FROM gender_age_test),
phone AS (
  SELECT * FROM phone_brand_device_model WHERE device_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY file_pos) = 1),
timed AS (
  SELECT device_id, (isodow(event_time) - 1)::INT AS weekday, hour(event_time)::INT AS hour,
         (isodow(event_time) - 1) || '_' || hour(event_time) AS slot
  FROM device_events WHERE event_time IS NOT NULL),
device_app AS (
  SELECT DISTINCT device_id, app_id FROM app_events LEFT JOIN device_events USING (event_id)
  WHERE app_id IS NOT NULL),
device_label AS (
  SELECT device_id, label_id, count(DISTINCT app_id) AS apps
  FROM device_app JOIN app_labels USING (app_id) WHERE label_id IS NOT NULL GROUP BY ALL),
cleaned AS (SELECT label_id, {CLEANED_CATEGORY_EXPR} AS category FROM label_categories),
device_category AS (
  SELECT DISTINCT device_id, category FROM device_label JOIN cleaned USING (label_id)),
device_word AS (
  SELECT DISTINCT device_id, word
  FROM (SELECT device_id, unnest(string_split(category, ' ')) AS word FROM device_category)
  WHERE word <> '' AND device_id IS NOT NULL)"""

MATRIX_CTES = f"""{LINK_CTES},
device_value AS (
  SELECT DISTINCT * FROM (
    SELECT device_id, 'brand' AS block, NULL::BIGINT AS number, phone_brand AS feature_value
    FROM phone
    UNION ALL SELECT device_id, 'model', NULL, device_model FROM phone
    UNION ALL SELECT device_id, 'app', app_id, app_id::VARCHAR FROM device_app
    UNION ALL SELECT device_id, 'label', label_id, label_id::VARCHAR FROM device_label
    UNION ALL SELECT NULL, 'label', label_id, label_id::VARCHAR FROM app_labels
    UNION ALL SELECT device_id, 'category', NULL, category FROM device_category
    UNION ALL SELECT device_id, 'weekday', weekday, weekday::VARCHAR FROM timed
    UNION ALL SELECT NULL, 'weekday', range, range::VARCHAR FROM range(7)
    UNION ALL SELECT device_id, 'hour', hour, hour::VARCHAR FROM timed
    UNION ALL SELECT NULL, 'hour', range, range::VARCHAR FROM range(24)
    UNION ALL SELECT device_id, 'slot', NULL, slot FROM timed
    UNION ALL SELECT device_id, 'word', NULL, word FROM device_word)
  WHERE feature_value IS NOT NULL),
vocabulary AS (
  SELECT block, feature_value,
         row_number() OVER (PARTITION BY block ORDER BY number, feature_value) - 1 AS code
  FROM (SELECT DISTINCT block, number, feature_value FROM device_value)),
block_width AS (
  SELECT block, block_no, CASE WHEN block = 'slot' THEN 168 ELSE count(code) END AS width
  FROM (SELECT unnest(['brand', 'model', 'app', 'label', 'category', 'weekday', 'hour', 'slot',
                       'word']) AS block, unnest(range(9)) AS block_no)
  LEFT JOIN vocabulary USING (block) GROUP BY block, block_no),
layout AS (
  SELECT block, width, (sum(width) OVER (ORDER BY block_no) - width)::BIGINT AS first_index
  FROM block_width),
feature AS (
  SELECT *, first_index + code AS feature_index FROM vocabulary JOIN layout USING (block)),
entry AS (
  SELECT split, device_id, block, feature_value, code, width, feature_index
  FROM cohort JOIN device_value USING (device_id) JOIN feature USING (block, feature_value)),
class AS (
  SELECT demo_group, (row_number() OVER (ORDER BY demo_group) - 1)::INT AS label,
         count(*) AS devices
  FROM gender_age_train WHERE demo_group IS NOT NULL GROUP BY demo_group),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY split ORDER BY file_pos) - 1 AS row_id FROM cohort)"""

_ENTRIES = f"WITH {MATRIX_CTES} SELECT split, device_id, block, code, width FROM entry"

ATTRIBUTE_FEATURES = f"{_ENTRIES} WHERE block IN ('brand', 'model')"

TIME_FEATURES = f"{_ENTRIES} WHERE block IN ('weekday', 'hour', 'slot')"

APP_LABEL_FEATURES = f"{_ENTRIES} WHERE block IN ('app', 'label')"

CATEGORY_FEATURES = f"""WITH {MATRIX_CTES}
SELECT split, device_id, feature_value AS category, code, width FROM entry WHERE block = 'category'
"""

WORD_FEATURES = f"""WITH {MATRIX_CTES}
SELECT split, device_id, feature_value AS word, code, width FROM entry WHERE block = 'word'
"""

BASIC_FEATURES_JOB = f"""WITH {MATRIX_CTES}
SELECT split, device_id, row_id,
  max(code) FILTER (block = 'brand') AS brand_code,
  max(code) FILTER (block = 'model') AS model_code,
  coalesce(string_agg(code, ',' ORDER BY code) FILTER (block = 'weekday'), '') AS weekdays,
  coalesce(string_agg(code, ',' ORDER BY code) FILTER (block = 'hour'), '') AS hours,
  coalesce(string_agg(code, ',' ORDER BY code) FILTER (block = 'slot'), '') AS slot_codes
FROM numbered LEFT JOIN entry USING (split, device_id) GROUP BY ALL
"""

DESIGN_MATRIX = f"""WITH {MATRIX_CTES}
SELECT split, device_id, row_id, label, (SELECT sum(width) FROM layout)::BIGINT AS width,
       coalesce(string_agg(feature_index, ',' ORDER BY feature_index), '') AS indices
FROM numbered LEFT JOIN class USING (demo_group) LEFT JOIN entry USING (split, device_id)
GROUP BY split, device_id, row_id, label
"""

FIT_VOCABULARIES = f"""WITH {MATRIX_CTES}
SELECT block, feature_value, code FROM vocabulary WHERE block NOT IN ('weekday', 'hour')
"""

APPLY_VOCABULARY = f"""WITH {LINK_CTES},
known AS (
  SELECT app_id, row_number() OVER (ORDER BY app_id) - 1 AS code
  FROM device_app JOIN gender_age_train USING (device_id) GROUP BY app_id)
SELECT device_id, app_id, code, code IS NULL AS unseen
FROM device_app JOIN gender_age_test USING (device_id) LEFT JOIN known USING (app_id)
"""

ENCODE_TARGET = f"""WITH {MATRIX_CTES}
SELECT demo_group, label, devices, devices / sum(devices) OVER () AS share FROM class
"""

FEATURE_LAYOUT = f"""WITH {MATRIX_CTES}
SELECT split, block, first_index, place.width, count(device_id) AS entries,
       count(DISTINCT device_id) AS devices
FROM (SELECT unnest(['train', 'test']) AS split, * FROM layout) AS place
LEFT JOIN entry USING (split, block) GROUP BY ALL
"""

FEATURE_SUPPORT = f"""WITH {MATRIX_CTES}
SELECT *, train_devices / nullif((SELECT count(*) FROM gender_age_train), 0)
          - test_devices / nullif((SELECT count(*) FROM gender_age_test), 0) AS share_gap
FROM (
  SELECT feature_index, feature.block, feature.feature_value,
         count(*) FILTER (split = 'train') AS train_devices,
         count(*) FILTER (split = 'test') AS test_devices
  FROM feature LEFT JOIN entry USING (feature_index) GROUP BY ALL)
"""
