SELECT
    platform,
    customer_uuid,
    count(*) AS payments,
    count(*) FILTER (event_type = 'SUBSCRIPTION_RENEWED') AS renewals,
    count(*) - count(amount_eur) AS unpriced_payments,
    round(coalesce(sum(amount::DECIMAL(24, 6) * rate::DECIMAL(13, 6)), 0), 2)::DOUBLE
        AS revenue_eur,
    min(event_timestamp) AS first_paid_at,
    max(event_timestamp) AS last_paid_at
FROM {{payment_facts}}
WHERE customer_uuid IS NOT NULL
GROUP BY ALL
