SELECT
    format('{}:{}|{}:{}', len(platform), platform, len(customer_uuid), customer_uuid)
        AS customer_key,
    platform,
    customer_uuid,
    last(customer_email ORDER BY event_timestamp NULLS FIRST, event_id NULLS FIRST)
        FILTER (customer_email IS NOT NULL) AS customer_email,
    coalesce(
        last(country_code ORDER BY event_timestamp NULLS FIRST, event_id NULLS FIRST)
            FILTER (country_code <> 'unknown'),
        'unknown'
    ) AS country,
    min(customer_created_at) AS customer_created_at,
    min(event_timestamp) AS first_event_at,
    max(event_timestamp) AS last_event_at,
    count(*) AS events
FROM {{unified_events}}
WHERE customer_uuid IS NOT NULL
GROUP BY platform, customer_uuid
