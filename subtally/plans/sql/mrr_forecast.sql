WITH revenue AS (
    SELECT platform, country, report_month, sum(mrr_eur) AS mrr_eur
    FROM {{subscriber_snapshot}}
    GROUP BY ALL
),
calendar AS (
    SELECT platform, country,
        unnest(generate_series(min(report_month), {{final_month}}, INTERVAL 1 MONTH))
            AS report_month
    FROM revenue
    GROUP BY platform, country
),
series AS (
    SELECT *, coalesce(mrr_eur, 0) AS y,
        row_number() OVER (PARTITION BY platform, country ORDER BY report_month) AS x
    FROM calendar
    LEFT JOIN revenue USING (platform, country, report_month)
),
lines AS (
    SELECT platform, country, max(report_month) AS last_month, count(*)::INT AS months_used,
        if(months_used = 1, 0, regr_slope(y, x)) AS slope,
        if(months_used = 1, max(y), regr_intercept(y, x)) AS intercept
    FROM series
    GROUP BY platform, country
)
SELECT
    platform,
    country,
    last_month + to_months(ahead) AS forecast_month,
    months_used,
    intercept + slope * (months_used + ahead) AS forecast_mrr_eur
FROM lines, (VALUES (1), (2), (3)) AS horizon (ahead)
