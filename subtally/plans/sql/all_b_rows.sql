-- The CSV platform's raw history and its accepted deliveries together.
FROM raw_b_events
UNION ALL
SELECT * EXCLUDE (delivery_id, record_no) FROM {{ingest_feed_b}}
