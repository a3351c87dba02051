WITH active AS {{subscriber_snapshot}}
SELECT
    this.platform,
    this.subscription_type,
    this.renewal_period,
    count(*) AS subscriber_months,
    1 - count(later.platform) / count(*) AS churn_rate,
    avg(this.mrr_eur) AS average_mrr_eur,
    average_mrr_eur / nullif(churn_rate, 0) AS lifetime_value_eur
FROM active AS this
LEFT JOIN active AS later
    ON later.platform = this.platform
    AND later.customer_uuid = this.customer_uuid
    AND later.report_month = this.report_month + INTERVAL 1 MONTH
WHERE this.report_month < {{final_month}}
GROUP BY 1, 2, 3
