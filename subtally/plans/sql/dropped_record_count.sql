SELECT count(*) FILTER (rate_to_eur IS NULL) AS dropped_count
FROM (SELECT date_trunc('month', event_timestamp) AS month, currency FROM {{unified_events}})
LEFT JOIN (SELECT date_trunc('month', date) AS month, * FROM {{clean_rates}})
    USING (currency, month)
WHERE currency <> 'EUR'
