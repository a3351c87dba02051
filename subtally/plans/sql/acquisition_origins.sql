SELECT
    event_month AS report_month,
    platform,
    count(*) AS starts,
    count(*) FILTER (event_no = 1 AND predecessor IS NULL) AS new_accounts,
    count(*) FILTER (event_no = 1 AND predecessor IS NOT NULL) AS migrated_accounts,
    count(*) FILTER (event_no > 1) AS restarts
FROM {{lifecycle_events}}
LEFT JOIN (
    SELECT 'fenster' AS platform, cid AS customer_uuid, predecessor FROM {{migration_chains}}
) USING (platform, customer_uuid)
WHERE event_type = 'SUBSCRIPTION_STARTED'
GROUP BY ALL
