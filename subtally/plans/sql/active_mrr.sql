SELECT
    report_month, platform, subscription_type, country,
    count(*) AS active_subscriptions,
    count(*) - count(mrr_eur) AS unpriced_subscriptions,
    sum(mrr_eur) AS active_mrr_eur
FROM {{subscriber_snapshot}}
GROUP BY ALL
