WITH counts AS (
    SELECT column_name, text, count(*) AS n
    FROM feed_a_export UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    coalesce(sum(n), 0)::BIGINT AS value_count,
    coalesce(sum(n) FILTER (text = ''), 0)::BIGINT AS empty_count,
    count(text) AS distinct_count,
    first(text ORDER BY n DESC, text) AS top_value,
    coalesce(max(n), 0) AS top_count
FROM (DESCRIBE feed_a_export)
LEFT JOIN counts USING (column_name)
GROUP BY ALL
