SELECT
    platform, event_id, customer_uuid, event_timestamp, currency, amount,
    lag(event_id) OVER same_charge AS previous_event_id,
    epoch(event_timestamp - lag(event_timestamp) OVER same_charge) AS gap_seconds
FROM {{lifecycle_events}}
WHERE status = 'subscribed' AND currency IS NOT NULL AND amount > 0
WINDOW same_charge AS (PARTITION BY platform, customer_uuid, currency, amount ORDER BY event_no)
QUALIFY gap_seconds <= 600
