WITH rates AS (
    SELECT *, count(*) OVER (PARTITION BY currency, date_trunc('month', date)) AS sharing
    FROM {{clean_rates}}
),
events AS (
    SELECT *, count(event_id) OVER (PARTITION BY event_id) AS sharing FROM {{unified_events}}
),
report AS {{monthly_report}},
-- A row that is not "present" keeps the tests of an empty table in the result.
outcomes AS (
    SELECT 'unified_events' AS table_name, unnest([
        ('not_null', 'event_id', event_id IS NULL),
        ('not_null', 'event_timestamp', event_timestamp IS NULL),
        ('not_null', 'customer_uuid', customer_uuid IS NULL),
        ('not_null', 'currency', currency IS NULL),
        ('not_null', 'amount', amount IS NULL),
        ('unique', 'event_id', sharing > 1),
        ('accepted_values', 'event_type', event_type NOT IN (
            'SUBSCRIPTION_STARTED', 'SUBSCRIPTION_RENEWED', 'SUBSCRIPTION_CANCELLED'
        )),
        ('accepted_values', 'subscription_type', subscription_type NOT IN ('standard', 'premium')),
        ('accepted_values', 'renewal_period', renewal_period NOT IN ('monthly', 'yearly')),
        ('relationships', 'currency', currency <> 'EUR' AND NOT EXISTS (
            FROM rates WHERE rates.currency = events.currency
        ))
    ]) AS outcome, present
    FROM (SELECT true AS present, * FROM events UNION ALL BY NAME SELECT false AS present) AS events
    UNION ALL
    SELECT 'clean_rates', unnest([
        ('not_null', 'date', date IS NULL),
        ('not_null', 'currency', currency IS NULL),
        ('not_null', 'rate_to_eur', rate_to_eur IS NULL),
        ('unique', 'currency_month', sharing > 1 AND date IS NOT NULL AND currency IS NOT NULL)
    ]), present
    FROM (SELECT true AS present, * FROM rates UNION ALL BY NAME SELECT false AS present)
    UNION ALL
    SELECT 'monthly_report', unnest([
        ('not_null', 'report_month', report_month IS NULL),
        ('not_null', 'mrr_eur', mrr_eur IS NULL)
    ]), present
    FROM (SELECT true AS present, * FROM report UNION ALL BY NAME SELECT false AS present)
)
SELECT
    table_name,
    outcome[1] AS check_name,
    outcome[2] AS column_name,
    count(*) FILTER (present) AS rows_checked,
    count(*) FILTER (present AND outcome[3]) AS rows_failed,
    rows_failed = 0 AS passed
FROM outcomes
GROUP BY 1, 2, 3
