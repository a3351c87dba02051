WITH new_a AS (SELECT * EXCLUDE (delivery_id, record_no) FROM {{ingest_feed_a}}),
new_b AS (SELECT * EXCLUDE (delivery_id, record_no) FROM {{ingest_feed_b}}),
new_rates AS {{ingest_rates}}
FROM (
    WITH raw_a_events AS (FROM new_a), raw_b_events AS (FROM new_b), raw_rates AS (FROM new_rates)
    FROM {{monthly_report}}
)
