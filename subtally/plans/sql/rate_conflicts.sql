WITH quotes AS (
    SELECT
        upper(currency) AS currency,
        date_trunc('month', date::TIMESTAMP) AS report_month,
        count(DISTINCT date) AS quote_dates,
        count(DISTINCT rate) AS different_rates,
        min(rate) AS lowest_rate,
        max(rate) AS highest_rate
    FROM (SELECT *, if(isfinite(rate_to_eur), rate_to_eur, NULL) AS rate FROM raw_rates)
    WHERE currency IS NOT NULL AND date IS NOT NULL
    GROUP BY 1, 2
)
SELECT quotes.*, count(platform) AS events
FROM quotes
LEFT JOIN {{event_facts}} USING (currency, report_month)
WHERE quote_dates > 1 OR different_rates > 1
GROUP BY ALL
