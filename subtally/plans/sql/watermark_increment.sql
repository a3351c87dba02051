WITH new_a AS (SELECT * EXCLUDE (delivery_id, record_no) FROM {{ingest_feed_a}}),
new_b AS (SELECT * EXCLUDE (delivery_id, record_no) FROM {{ingest_feed_b}}),
history AS {{unified_events}},
arrivals AS (
    WITH raw_a_events AS (FROM new_a), raw_b_events AS (FROM new_b) FROM {{unified_events}}
),
decided AS (
    SELECT
        platform,
        event_id,
        event_timestamp,
        amount,
        coalesce(event_timestamp > old_watermark, event_timestamp IS NOT NULL) AS taken,
        EXISTS (
            FROM history
            WHERE history.platform = arrivals.platform
                AND history.event_id IS NOT DISTINCT FROM arrivals.event_id
        ) AS already_stored,
        old_watermark
    FROM arrivals
    LEFT JOIN (SELECT platform, max(event_timestamp) AS old_watermark FROM history GROUP BY ALL)
        USING (platform)
)
SELECT
    *,
    coalesce(max(event_timestamp) FILTER (taken) OVER (PARTITION BY platform), old_watermark)
        AS new_watermark
FROM decided
