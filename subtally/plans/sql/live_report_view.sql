SELECT 'built' AS phase, * FROM {{monthly_report}}
UNION ALL
SELECT 'merged', * EXCLUDE (change_type) FROM {{incremental_refresh}}
UNION ALL
SELECT 'rebuilt', * FROM {{idempotent_rerun}}
