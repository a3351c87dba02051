WITH pairs AS (
    SELECT *, lag(status) OVER account AS was, lag(event_id) OVER account AS previous_event_id
    FROM {{lifecycle_events}}
    WINDOW account AS (PARTITION BY platform, customer_uuid ORDER BY event_no)
)
SELECT
    platform,
    event_id,
    customer_uuid,
    event_timestamp,
    CASE
        WHEN was IS NULL AND event_type <> 'SUBSCRIPTION_STARTED' THEN 'no_start'
        WHEN was = 'subscribed' AND event_type = 'SUBSCRIPTION_STARTED' THEN 'start_without_cancel'
        WHEN was = 'cancelled' AND event_type = 'SUBSCRIPTION_RENEWED' THEN 'renewal_after_cancel'
        WHEN was = 'cancelled' AND status = 'cancelled' THEN 'double_cancel'
    END AS anomaly,
    previous_event_id
FROM pairs
WHERE anomaly IS NOT NULL
