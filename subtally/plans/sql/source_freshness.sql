WITH deliveries AS (
    SELECT 'feed_a' AS source, delivery_id, received_at::TIMESTAMP AS received_at
    FROM feed_a_payloads
    UNION ALL
    SELECT 'feed_b', delivery_id, received_at::TIMESTAMP FROM feed_b_files
),
records AS (
    SELECT 'feed_a' AS source, delivery_id, record_no, event_timestamp FROM {{ingest_feed_a}}
    UNION ALL
    SELECT 'feed_b', delivery_id, record_no, ts FROM {{ingest_feed_b}}
)
SELECT
    source,
    date_trunc('day', received_at) AS received_day,
    count(DISTINCT delivery_id) AS deliveries,
    count(*) FILTER (rows_landed IS NULL) AS rejected,
    count(record_no) AS rows_landed,
    count(*) FILTER (epoch(received_at - event_timestamp) > 86400) AS late_rows,
    max(epoch(received_at - event_timestamp)) AS max_lag_seconds,
    max(event_timestamp) AS newest_event
FROM deliveries
LEFT JOIN {{accepted_deliveries}} USING (source, delivery_id)
LEFT JOIN records USING (source, delivery_id)
GROUP BY ALL
