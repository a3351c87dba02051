SELECT
    country,
    (row_number() OVER (
        PARTITION BY country ORDER BY revenue_eur DESC, platform, customer_uuid
    ))::INT AS rank_no,
    platform,
    customer_uuid,
    revenue_eur,
    revenue_eur / nullif(sum(revenue_eur::DECIMAL(24, 2)) OVER (PARTITION BY country), 0)
        AS country_share
FROM {{customer_revenue}}
JOIN {{customer_dimension}} USING (platform, customer_uuid)
QUALIFY rank_no <= 10
