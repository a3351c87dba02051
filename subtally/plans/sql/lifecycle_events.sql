-- The starts, renewals and cancellations that have an account and a time, numbered per account.
SELECT
    *,
    if(event_type = 'SUBSCRIPTION_CANCELLED', 'cancelled', 'subscribed') AS status,
    date_trunc('month', event_timestamp) AS event_month,
    row_number() OVER (
        PARTITION BY platform, customer_uuid ORDER BY event_timestamp, event_id NULLS FIRST
    ) AS event_no
FROM {{unified_events}}
WHERE customer_uuid IS NOT NULL
    AND event_timestamp IS NOT NULL
    AND event_type IN ('SUBSCRIPTION_STARTED', 'SUBSCRIPTION_RENEWED', 'SUBSCRIPTION_CANCELLED')
