WITH totals AS (
    SELECT
        report_month, platform, currency,
        count(*) AS subscriptions,
        sum(monthly_amount) AS local_mrr,
        sum(mrr_eur) AS mrr_eur
    FROM {{subscriber_snapshot}}
    WHERE mrr_eur IS NOT NULL
    GROUP BY ALL
),
first_rates AS (
    SELECT currency, arg_min(rate_to_eur, date) AS first_rate
    FROM {{clean_rates}}
    WHERE rate_to_eur IS NOT NULL
    GROUP BY ALL
)
SELECT
    totals.*,
    if(currency = 'EUR', 1, first_rate) AS base_rate,
    local_mrr * base_rate AS constant_mrr_eur
FROM totals
LEFT JOIN first_rates USING (currency)
