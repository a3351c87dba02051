SELECT *, amount / median_amount AS ratio
FROM (
    SELECT
        platform, event_id, currency, subscription_type, renewal_period, app_version, amount,
        median(amount) OVER (PARTITION BY platform, currency, subscription_type, renewal_period)
            AS median_amount
    FROM {{unified_events}}
    WHERE event_type IN ('SUBSCRIPTION_STARTED', 'SUBSCRIPTION_RENEWED') AND amount > 0
)
WHERE amount > 20 * median_amount
