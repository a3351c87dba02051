WITH marked AS (
    SELECT *, [status, subscription_type, renewal_period] AS state,
        state IS DISTINCT FROM lag(state)
            OVER (PARTITION BY platform, customer_uuid ORDER BY event_no) AS starts_run
    FROM {{lifecycle_events}}
),
runs AS (
    SELECT
        platform, customer_uuid, version_no, status, subscription_type, renewal_period,
        min(event_timestamp) AS valid_from,
        count(*) AS events
    FROM (
        SELECT *,
            count(*) FILTER (starts_run)
                OVER (PARTITION BY platform, customer_uuid ORDER BY event_no) AS version_no
        FROM marked
    )
    GROUP BY ALL
)
SELECT
    * EXCLUDE (events),
    lead(valid_from) OVER (PARTITION BY platform, customer_uuid ORDER BY version_no) AS valid_to,
    events
FROM runs
