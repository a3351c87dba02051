WITH priced AS (
    SELECT *, if(currency = 'EUR', 1, month_rate) AS rate
    FROM (SELECT *, date_trunc('month', event_timestamp) AS report_month FROM {{unified_events}})
    LEFT JOIN {{monthly_rates}} USING (currency, report_month)
)
SELECT
    platform,
    event_id,
    event_timestamp,
    report_month,
    event_type,
    customer_uuid,
    subscription_type,
    renewal_period,
    country_code AS country,
    currency,
    amount,
    rate,
    (amount::DECIMAL(24, 6) * rate::DECIMAL(13, 6))::DOUBLE AS amount_eur,
    (tax_amount::DECIMAL(24, 6) * rate::DECIMAL(13, 6))::DOUBLE AS tax_eur,
    CASE
        WHEN rate IS NULL THEN NULL
        WHEN event_type = 'SUBSCRIPTION_CANCELLED' THEN 0
        ELSE amount_eur / if(renewal_period = 'yearly', 12, 1)
    END AS mrr_eur
FROM priced
