SELECT * REPLACE (
    event_timestamp::TIMESTAMP AS event_timestamp,
    customer_created_at::TIMESTAMP AS customer_created_at
)
FROM raw_a_events
WHERE currency = 'GBP'
