WITH RECURSIVE used AS (
    SELECT DISTINCT
        platform,
        customer_uuid,
        platform || ':' || customer_uuid AS account,
        nullif(trim(lower(customer_email), ' '), '') AS address
    FROM {{unified_events}}
    WHERE customer_uuid IS NOT NULL
),
reached AS (
    SELECT platform, customer_uuid, account FROM used
    UNION
    SELECT reached.platform, reached.customer_uuid, neighbour.account
    FROM reached
    JOIN used USING (account)
    JOIN used AS neighbour USING (address)
)
SELECT
    platform,
    customer_uuid,
    min(account) AS cluster_id,
    count(*) AS cluster_size,
    count(DISTINCT split_part(account, ':', 1)) > 1 AS cross_platform
FROM reached
GROUP BY ALL
