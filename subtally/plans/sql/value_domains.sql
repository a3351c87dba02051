SELECT table_name, column_name, text AS raw_value, count(*) AS row_count
FROM {{raw_cells}}
WHERE table_name <> 'raw_rates' AND column_name IN (
    'subscription_type', 'event_type', 'renewal_period', 'currency', 'processing_status',
    'plan', 'type', 'ccy'
)
GROUP BY ALL
