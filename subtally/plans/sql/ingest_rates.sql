SELECT
    delivery_id,
    record_no,
    (max(text) FILTER (name = 'date'))::TIMESTAMPTZ::TIMESTAMP AS date,
    max(text) FILTER (name = 'currency') AS currency,
    (max(text) FILTER (name = 'rate_to_eur'))::DOUBLE AS rate_to_eur
FROM {{csv_fields}}
JOIN {{accepted_deliveries}} USING (source, delivery_id)
WHERE source = 'rates'
GROUP BY ALL
