SELECT platform, event_id, event_timestamp, report_month, event_type, currency, amount
FROM {{event_facts}}
WHERE currency IS NOT NULL AND rate IS NULL
