-- The raw rates and the accepted rate deliveries together.
FROM raw_rates
UNION ALL
SELECT * EXCLUDE (delivery_id, record_no) FROM {{ingest_rates}}
