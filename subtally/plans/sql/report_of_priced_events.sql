-- The report over a table priced_events, which has unified events with their rate.
-- Money is counted in whole trillionths of a euro per year.
WITH totals AS (
    SELECT
        date_trunc('month', event_timestamp) AS report_month,
        platform,
        subscription_type,
        country_code AS country,
        count(*) FILTER (event_type = 'SUBSCRIPTION_STARTED') AS acquisitions,
        count(*) FILTER (event_type = 'SUBSCRIPTION_RENEWED') AS renewals,
        count(*) FILTER (event_type = 'SUBSCRIPTION_CANCELLED') AS cancellations,
        sum(if(
            event_type = 'SUBSCRIPTION_CANCELLED',
            0,
            (amount * 1e6)::HUGEINT * (rate * 1e6)::HUGEINT * if(renewal_period = 'yearly', 1, 12)
        )) AS annual,
        count(*) FILTER (borrowed) AS fallback_events
    FROM priced_events
    WHERE rate IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (annual, fallback_events),
    (sign(annual) * ((abs(annual) + 60_000_000_000) // 120_000_000_000))::DOUBLE / 100 AS mrr_eur,
    fallback_events
FROM totals
