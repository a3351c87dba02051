WITH all_a AS {{all_a_rows}}, all_b AS {{all_b_rows}}, all_rates AS {{all_rate_rows}}
FROM (
    WITH raw_a_events AS (FROM all_a), raw_b_events AS (FROM all_b), raw_rates AS (FROM all_rates)
    FROM {{monthly_report}}
)
