WITH RECURSIVE active AS {{subscriber_snapshot}},
calendar AS (
    SELECT platform, customer_uuid,
        unnest(generate_series(min(report_month), {{final_month}}, INTERVAL 1 MONTH))
            AS report_month
    FROM active
    GROUP BY platform, customer_uuid
),
states AS (
    SELECT
        platform,
        CASE
            WHEN active.platform IS NULL THEN 'inactive'
            WHEN subscription_type IN ('premium', 'standard') THEN subscription_type
            ELSE 'other'
        END AS state,
        lead(state) OVER (PARTITION BY platform, customer_uuid ORDER BY report_month) AS target
    FROM calendar
    LEFT JOIN active USING (platform, customer_uuid, report_month)
),
chances AS (
    SELECT platform, state, target,
        count(*) / sum(count(*)) OVER (PARTITION BY platform, state) AS p
    FROM states
    WHERE target IS NOT NULL
    GROUP BY 1, 2, 3
),
expected AS (
    SELECT platform, 0 AS months_ahead, state, count(*)::DOUBLE AS accounts
    FROM states
    WHERE target IS NULL
    GROUP BY ALL
    UNION ALL
    SELECT platform, months_ahead + 1, coalesce(target, state), sum(accounts * coalesce(p, 1))
    FROM expected
    LEFT JOIN chances USING (platform, state)
    WHERE months_ahead < 12
    GROUP BY ALL
),
grid AS (
    FROM (SELECT DISTINCT platform FROM active),
        (SELECT unnest(range(1, 13))::INT AS months_ahead),
        (SELECT unnest(['premium', 'standard', 'other', 'inactive']) AS state)
)
SELECT grid.*, coalesce(accounts, 0) AS expected_accounts
FROM grid
LEFT JOIN expected USING (platform, months_ahead, state)
