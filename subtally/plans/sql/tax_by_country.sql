SELECT
    date_trunc('quarter', event_timestamp) AS quarter_start,
    platform,
    country,
    count(*) AS events,
    count(*) - count(rate) AS unconverted_events,
    count(rate) - count(tax_eur) AS missing_tax_events,
    coalesce(sum(amount_eur), 0) AS amount_eur,
    coalesce(sum(tax_eur), 0) AS tax_eur
FROM {{event_facts}}
WHERE event_timestamp IS NOT NULL AND event_type IS DISTINCT FROM 'SUBSCRIPTION_CANCELLED'
GROUP BY 1, 2, 3
