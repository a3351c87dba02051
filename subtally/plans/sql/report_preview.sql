SELECT
    (row_number() OVER (ORDER BY report_month, platform, country, subscription_type))::INT
        AS row_no,
    *
FROM {{monthly_report}}
QUALIFY row_no <= 100
