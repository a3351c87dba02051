SELECT *, row_count - distinct_rows AS duplicate_rows
FROM (
    SELECT 'raw_a_events' AS table_name, count(*) AS row_count, count(DISTINCT a) AS distinct_rows
    FROM raw_a_events AS a
    UNION ALL
    SELECT 'raw_b_events', count(*), count(DISTINCT b) FROM raw_b_events AS b
)
