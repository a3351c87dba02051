WITH versions AS (
    SELECT 'apfel' AS platform, event_id, event_timestamp::TIMESTAMP AS instant
    FROM raw_a_events
    WHERE processing_status ILIKE 'completed'
    UNION ALL
    SELECT 'fenster', id, ts::TIMESTAMP FROM raw_b_events
)
SELECT
    platform,
    date_trunc('month', first_at) AS from_month,
    date_trunc('month', event_timestamp) AS to_month,
    count(*) AS events,
    max(epoch(event_timestamp - first_at)) / 86400 AS longest_move_days
FROM {{unified_events}}
JOIN (SELECT platform, event_id, min(instant) AS first_at FROM versions GROUP BY ALL)
    USING (platform, event_id)
WHERE from_month <> to_month
GROUP BY ALL
