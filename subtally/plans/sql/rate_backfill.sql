WITH all_rates AS {{all_rate_rows}},
old_report AS {{monthly_report}},
new_report AS (WITH raw_rates AS (FROM all_rates) FROM {{monthly_report}}),
sides AS (
    SELECT true AS is_old, * FROM (FROM old_report EXCEPT FROM new_report)
    UNION ALL
    SELECT false, * FROM (FROM new_report EXCEPT FROM old_report)
)
SELECT
    report_month,
    platform,
    subscription_type,
    country,
    max(acquisitions + renewals + cancellations) FILTER (is_old) AS old_events,
    max(acquisitions + renewals + cancellations) FILTER (NOT is_old) AS new_events,
    max(mrr_eur) FILTER (is_old) AS old_mrr_eur,
    max(mrr_eur) FILTER (NOT is_old) AS new_mrr_eur
FROM sides
GROUP BY ALL
