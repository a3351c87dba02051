-- One row per column of the raw tables.
WITH described AS (
    SELECT 'raw_a_events' AS table_name, row_number() OVER () AS n, * FROM (DESCRIBE raw_a_events)
    UNION ALL
    SELECT 'raw_b_events', row_number() OVER (), * FROM (DESCRIBE raw_b_events)
    UNION ALL
    SELECT 'raw_rates', row_number() OVER (), * FROM (DESCRIBE raw_rates)
)
SELECT
    table_name,
    column_name,
    n::INT AS column_no,
    replace(lower(split_part(column_type, ' ', 1)), 'varchar', 'string') AS data_type
FROM described
