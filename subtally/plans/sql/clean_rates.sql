SELECT
    date::TIMESTAMP AS date,
    upper(currency) AS currency,
    max(rate_to_eur) FILTER (isfinite(rate_to_eur)) AS rate_to_eur
FROM raw_rates
GROUP BY ALL
