WITH attempts AS (
    SELECT DISTINCT
        event_id, event_timestamp::TIMESTAMP AS tried_at, upper(processing_status) AS status
    FROM raw_a_events
    WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL
),
failures AS (
    SELECT event_id, min(tried_at) AS first_failed_at, count(*) AS failed_attempts
    FROM attempts
    WHERE status = 'FAILED'
    GROUP BY ALL
)
SELECT *, epoch(recovered_at - first_failed_at) AS seconds_to_recover
FROM (
    SELECT *, (
        SELECT min(tried_at)
        FROM attempts
        WHERE event_id = failures.event_id AND status = 'COMPLETED' AND tried_at > first_failed_at
    ) AS recovered_at
    FROM failures
)
