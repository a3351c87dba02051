WITH quotes AS (FROM {{clean_rates}} WHERE rate_to_eur IS NOT NULL),
latest AS (
    SELECT events.*, arg_max(rate_to_eur, date) AS last_rate, max(date) AS quoted_at
    FROM {{unified_events}} AS events
    LEFT JOIN quotes
        ON quotes.currency = events.currency AND date_trunc('month', date) <= event_timestamp
    GROUP BY ALL
),
priced_events AS (
    SELECT
        *,
        if(currency = 'EUR', 1, last_rate) AS rate,
        currency <> 'EUR' AND quoted_at < date_trunc('month', event_timestamp) AS borrowed
    FROM latest
)
FROM {{report_of_priced_events}}
