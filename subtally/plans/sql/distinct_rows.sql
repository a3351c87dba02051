WITH different AS (
    SELECT *, count(*) AS copies FROM raw_a_events WHERE event_id IS NOT NULL GROUP BY ALL
)
SELECT
    * REPLACE (
        event_timestamp::TIMESTAMP AS event_timestamp,
        customer_created_at::TIMESTAMP AS customer_created_at
    ),
    count(*) OVER (PARTITION BY event_id) AS versions
FROM different
QUALIFY sum(copies) OVER (PARTITION BY event_id) > 1
