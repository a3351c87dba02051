WITH active AS {{subscriber_snapshot}}
SELECT
    opening.report_month + INTERVAL 1 MONTH AS report_month,
    opening.platform,
    opening.subscription_type,
    opening.country,
    count(*) AS opening_subscriptions,
    count(*) - count(later.platform) AS churned,
    churned / opening_subscriptions AS churn_rate,
    coalesce(sum(opening.mrr_eur), 0) AS opening_mrr,
    coalesce(sum(later.mrr_eur), 0) AS retained_mrr,
    if(abs(opening_mrr) > 1e-9, retained_mrr / opening_mrr, NULL) AS net_retention
FROM active AS opening
LEFT JOIN active AS later
    ON later.platform = opening.platform
    AND later.customer_uuid = opening.customer_uuid
    AND later.report_month = opening.report_month + INTERVAL 1 MONTH
WHERE opening.report_month < {{final_month}}
GROUP BY 1, 2, 3, 4
