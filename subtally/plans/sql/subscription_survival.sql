WITH active AS (
    SELECT *, report_month - to_months(
        (row_number() OVER (PARTITION BY platform, customer_uuid ORDER BY report_month))::INT
    ) AS spell
    FROM {{subscriber_snapshot}}
),
spells AS (
    SELECT
        platform,
        first(subscription_type ORDER BY report_month) AS subscription_type,
        count(*)::INT AS months,
        max(report_month) = {{final_month}} AS running
    FROM active
    GROUP BY platform, customer_uuid, spell
),
lengths AS (
    SELECT
        platform, subscription_type, months,
        (sum(count(*)) OVER (PARTITION BY platform, subscription_type ORDER BY months DESC))::BIGINT
            AS at_risk,
        count(*) FILTER (NOT running) AS ended,
        count(*) FILTER (running) AS censored
    FROM spells
    GROUP BY 1, 2, 3
)
SELECT
    *,
    product(1 - ended / at_risk) OVER (PARTITION BY platform, subscription_type ORDER BY months)
        AS survival
FROM lengths
