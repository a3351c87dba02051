-- The column names that each source is expected to send.
SELECT 'feed_a' AS source, list(column_name) AS declared FROM (DESCRIBE raw_a_events)
UNION ALL
SELECT 'feed_b', list(column_name) FROM (DESCRIBE raw_b_events)
UNION ALL
SELECT 'rates', list(column_name) FROM (DESCRIBE raw_rates)
