SELECT 'stopped' AS phase, * FROM {{monthly_report}}
UNION ALL
SELECT 'restarted', * FROM {{idempotent_rerun}}
