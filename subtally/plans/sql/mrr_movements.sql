WITH active AS (
    SELECT platform, customer_uuid, report_month, coalesce(mrr_eur, 0) AS now,
        report_month = min(report_month) OVER (PARTITION BY platform, customer_uuid) AS is_new
    FROM {{subscriber_snapshot}}
),
shifted AS (
    SELECT platform, customer_uuid, report_month + INTERVAL 1 MONTH AS report_month, now AS was
    FROM active
)
SELECT
    platform,
    report_month,
    coalesce(sum(was), 0) AS opening_mrr,
    coalesce(sum(now) FILTER (is_new), 0) AS new_mrr,
    coalesce(sum(now) FILTER (NOT is_new AND was IS NULL), 0) AS reactivated_mrr,
    coalesce(sum(now - was) FILTER (now > was), 0) AS expansion_mrr,
    coalesce(sum(was - now) FILTER (now < was), 0) AS contraction_mrr,
    coalesce(sum(was) FILTER (now IS NULL), 0) AS churned_mrr,
    coalesce(sum(now), 0) AS closing_mrr
FROM active
FULL JOIN shifted USING (platform, customer_uuid, report_month)
WHERE report_month <= {{final_month}}
GROUP BY ALL
