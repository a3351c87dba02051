WITH deliveries AS (
    SELECT 'feed_a' AS source, * FROM feed_a_payloads
    UNION ALL SELECT 'feed_b', * FROM feed_b_files
    UNION ALL SELECT 'rates', * FROM rate_files
)
SELECT
    source,
    delivery_id,
    received_at::TIMESTAMP AS received_at,
    first(delivery_id) OVER same_body AS first_delivery_id,
    epoch(received_at - first(received_at) OVER same_body) AS seconds_later
FROM deliveries
WHERE body IS NOT NULL
WINDOW same_body AS (PARTITION BY source, body ORDER BY received_at, delivery_id)
QUALIFY delivery_id <> first_delivery_id
