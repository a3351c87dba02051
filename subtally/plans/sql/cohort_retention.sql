WITH active AS (
    SELECT *, min(report_month) OVER (PARTITION BY platform, customer_uuid) AS cohort_month
    FROM {{subscriber_snapshot}}
),
cohorts AS (
    SELECT platform, cohort_month, count(DISTINCT customer_uuid) AS cohort_size
    FROM active
    GROUP BY ALL
)
SELECT
    platform,
    cohort_month,
    date_diff('month', cohort_month, report_month)::INT AS months_since,
    cohort_size,
    count(*) AS active_accounts,
    active_accounts / cohort_size AS retention,
    coalesce(sum(mrr_eur), 0) AS mrr_eur
FROM active
JOIN cohorts USING (platform, cohort_month)
GROUP BY 1, 2, 3, 4
