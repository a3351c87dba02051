WITH rates AS {{monthly_rates}},
months AS (
    SELECT currency, date_trunc('month', instant) AS report_month, sum(n)::BIGINT AS events
    FROM (
        SELECT currency, event_timestamp AS instant, 1 AS n FROM {{unified_events}}
        UNION ALL
        SELECT currency, date, 0 FROM {{clean_rates}}
    )
    WHERE currency <> 'EUR' AND instant IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT months.*, month_rate AS rate, (
        SELECT arg_max(earlier.month_rate, earlier.report_month)
        FROM rates AS earlier
        WHERE earlier.currency = months.currency AND earlier.report_month < months.report_month
    ) AS previous_rate
    FROM months
    LEFT JOIN rates USING (currency, report_month)
)
SELECT
    currency, report_month, rate, previous_rate,
    rate / nullif(previous_rate, 0) AS rate_ratio,
    events
FROM compared
