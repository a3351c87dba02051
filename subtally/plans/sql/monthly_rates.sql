-- The latest-dated non-null rate of each currency and month.
SELECT currency, date_trunc('month', date) AS report_month, arg_max(rate_to_eur, date) AS month_rate
FROM {{clean_rates}}
WHERE rate_to_eur IS NOT NULL
GROUP BY ALL
