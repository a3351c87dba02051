-- Each raw row once for every non-null key of it that is checked for repeats.
FROM (
    SELECT
        'raw_a_events' AS table_name,
        unnest(['session_id', 'customer_uuid', 'event_id']) AS key_column,
        unnest([session_id, customer_uuid, event_id]) AS key_value,
        event_id,
        event_timestamp::TIMESTAMP AS event_timestamp,
        event_type,
        customer_uuid,
        amount,
        true AS counted
    FROM raw_a_events
    UNION ALL
    SELECT 'raw_b_events', 'id', id, id, ts::TIMESTAMP, type, cid, price, row_hash IS NOT NULL
    FROM raw_b_events
)
WHERE key_value IS NOT NULL
