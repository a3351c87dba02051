WITH versions AS (
    SELECT
        'apfel' AS platform,
        if(currency = 'Euro', 'EUR', upper(currency)) AS currency,
        event_timestamp::TIMESTAMP AS instant
    FROM raw_a_events
    WHERE processing_status ILIKE 'completed'
    UNION ALL
    SELECT 'fenster', upper(ccy), ts::TIMESTAMP FROM raw_b_events
)
SELECT
    platform, currency, report_month,
    count(*) AS affected_rows,
    min(instant) AS first_event_at,
    max(instant) AS last_event_at
FROM (SELECT *, date_trunc('month', instant) AS report_month FROM versions)
ANTI JOIN {{monthly_rates}} USING (currency, report_month)
WHERE currency <> 'EUR'
GROUP BY ALL
