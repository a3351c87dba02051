SELECT 'raw' AS layer, 'raw_a_events' AS table_name, count(*) AS row_count FROM raw_a_events
UNION ALL SELECT 'raw', 'raw_b_events', count(*) FROM raw_b_events
UNION ALL SELECT 'raw', 'raw_rates', count(*) FROM raw_rates
UNION ALL SELECT 'cleaned', 'clean_feed_a', count(*) FROM {{clean_feed_a}}
UNION ALL SELECT 'cleaned', 'clean_feed_b', count(*) FROM {{clean_feed_b}}
UNION ALL SELECT 'cleaned', 'clean_rates', count(*) FROM {{clean_rates}}
UNION ALL SELECT 'cleaned', 'unified_events', count(*) FROM {{unified_events}}
UNION ALL SELECT 'report', 'monthly_report', count(*) FROM {{monthly_report}}
