WITH changes AS (
    SELECT *, [subscription_type, renewal_period] AS later,
        lag(later) OVER (PARTITION BY platform, customer_uuid ORDER BY event_no) AS earlier
    FROM {{lifecycle_events}}
    WHERE status = 'subscribed'
    QUALIFY earlier IS NOT NULL AND earlier IS DISTINCT FROM later
)
SELECT
    event_month AS report_month,
    platform,
    earlier[1] AS from_tier,
    earlier[2] AS from_period,
    later[1] AS to_tier,
    later[2] AS to_period,
    count(*) AS changes,
    count(DISTINCT customer_uuid) AS accounts
FROM changes
GROUP BY ALL
