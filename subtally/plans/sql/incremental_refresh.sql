WITH all_a AS {{all_a_rows}}, all_b AS {{all_b_rows}},
earlier AS {{monthly_report}},
refreshed AS (
    WITH raw_a_events AS (FROM all_a), raw_b_events AS (FROM all_b) FROM {{monthly_report}}
)
SELECT
    refreshed.*,
    CASE
        WHEN earlier.platform IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM refreshed THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM refreshed
LEFT JOIN earlier
    ON earlier.report_month IS NOT DISTINCT FROM refreshed.report_month
    AND earlier.platform = refreshed.platform
    AND earlier.subscription_type IS NOT DISTINCT FROM refreshed.subscription_type
    AND earlier.country = refreshed.country
