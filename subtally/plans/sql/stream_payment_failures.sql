SELECT
    date_trunc('day', event_timestamp::TIMESTAMP) AS event_day,
    app_version,
    count(*) AS attempts,
    count(*) FILTER (status = 'COMPLETED') AS completed,
    count(*) FILTER (status = 'FAILED') AS failed,
    failed / attempts AS failure_rate
FROM (
    SELECT DISTINCT event_id, event_timestamp, app_version, upper(processing_status) AS status
    FROM raw_a_events
    WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL
)
GROUP BY 1, 2
