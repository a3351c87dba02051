WITH unified AS {{unified_events}},
members AS (
    SELECT 'plan' AS dimension, [subscription_type, renewal_period] AS parts, 1 AS n FROM unified
    UNION ALL SELECT 'country', [country_code], 1 FROM unified
    UNION ALL SELECT 'currency', [currency], 1 FROM unified
    UNION ALL SELECT 'currency', [currency], 0 FROM {{clean_rates}}
)
SELECT
    dimension,
    array_to_string([coalesce(len(part) || ':' || part, '-') FOR part IN parts], '|') AS member_key,
    parts[1] AS member,
    parts[2] AS detail,
    sum(n)::BIGINT AS events
FROM members
GROUP BY ALL
