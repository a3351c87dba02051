-- The JSON platform's raw history and its accepted deliveries together.
FROM raw_a_events
UNION ALL
SELECT * EXCLUDE (delivery_id, record_no) FROM {{ingest_feed_a}}
