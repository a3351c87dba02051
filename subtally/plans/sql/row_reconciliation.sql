WITH raw_counts AS (
    SELECT
        'apfel' AS platform,
        date_trunc('month', event_timestamp::TIMESTAMP) AS report_month,
        count(*) AS raw_rows,
        count(*) FILTER (upper(processing_status) IS DISTINCT FROM 'COMPLETED') AS not_completed
    FROM raw_a_events
    GROUP BY ALL
    UNION ALL
    SELECT 'fenster', date_trunc('month', ts::TIMESTAMP), count(*), 0 FROM raw_b_events GROUP BY 2
)
SELECT
    raw_counts.*,
    raw_rows - not_completed - count(facts.platform) AS superseded,
    count(facts.platform) FILTER (currency IS NULL) AS no_currency,
    count(currency) FILTER (rate IS NULL) AS no_rate,
    count(rate) AS reported
FROM raw_counts
LEFT JOIN {{event_facts}} AS facts
    ON facts.platform = raw_counts.platform
    AND facts.report_month IS NOT DISTINCT FROM raw_counts.report_month
GROUP BY 1, 2, 3, 4
