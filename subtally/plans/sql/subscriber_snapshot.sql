WITH lifecycle AS {{lifecycle_events}},
months AS (
    SELECT unnest(generate_series(min(event_month), max(event_month), INTERVAL 1 MONTH))
        AS report_month
    FROM lifecycle
),
last_events AS (
    SELECT DISTINCT ON (report_month, platform, customer_uuid) *
    FROM months
    JOIN lifecycle ON event_month <= report_month
    ORDER BY event_no DESC
)
SELECT
    report_month, platform, customer_uuid, event_id, subscription_type, renewal_period,
    country_code AS country,
    currency,
    amount / if(renewal_period = 'yearly', 12, 1) AS monthly_amount,
    monthly_amount * if(currency = 'EUR', 1, month_rate) AS mrr_eur
FROM last_events
LEFT JOIN {{monthly_rates}} USING (currency, report_month)
WHERE status = 'subscribed'
    AND date_diff('month', event_month, report_month) < if(renewal_period = 'yearly', 12, 1)
