WITH running AS (
    SELECT *, if(renewal_period = 'yearly', 12, 1) AS months
    FROM {{subscriber_snapshot}}
    WHERE report_month = {{final_month}}
)
SELECT
    paid_through_month + INTERVAL 1 MONTH AS due_month,
    platform,
    running.renewal_period,
    count(*) AS subscriptions,
    count(*) - count(mrr_eur) AS unpriced_subscriptions,
    coalesce(sum(mrr_eur * months), 0) AS due_eur
FROM running
JOIN {{stream_subscription_state}} USING (platform, customer_uuid)
GROUP BY ALL
