WITH quotes AS (SELECT date_trunc('month', date) AS month, * FROM {{clean_rates}}),
priced_events AS (
    SELECT *, if(currency = 'EUR', 1, rate_to_eur) AS rate, false AS borrowed
    FROM (SELECT date_trunc('month', event_timestamp) AS month, * FROM {{unified_events}})
    LEFT JOIN quotes USING (currency, month)
)
SELECT * EXCLUDE (fallback_events) FROM {{report_of_priced_events}}
