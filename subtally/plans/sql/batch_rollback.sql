WITH good_a AS (FROM raw_a_events WHERE app_version IS DISTINCT FROM '5.2.1'),
good_b AS (FROM raw_b_events WHERE batch_id IS NULL OR batch_id <= 'batch_20251130')
FROM (WITH raw_a_events AS (FROM good_a), raw_b_events AS (FROM good_b) FROM {{monthly_report}})
