-- One row per value of the raw tables, as text.
WITH a AS (SELECT COLUMNS(*)::VARCHAR FROM raw_a_events),
b AS (SELECT COLUMNS(*)::VARCHAR FROM raw_b_events),
rates AS (SELECT COLUMNS(*)::VARCHAR FROM raw_rates)
SELECT 'raw_a_events' AS table_name, *
FROM a UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_b_events', * FROM b UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'raw_rates', * FROM rates UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
