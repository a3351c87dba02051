-- The CSV deliveries split into lines of fields, and whether each can be bound to its columns.
WITH bodies AS (
    SELECT 'feed_b' AS source, * FROM feed_b_files
    UNION ALL
    SELECT 'rates', * FROM rate_files
),
split AS (
    SELECT
        source,
        delivery_id,
        regexp_full_match(body || chr(10), '(("([^"]|"")*"|[^",\r\n]*)(,|\r?\n))*') AS well_quoted,
        [
            [
                CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ]
            FOR line IN regexp_extract_all(body, '(?:[^"\r\n]|"[^"]*")+')
        ] AS lines
    FROM bodies
)
SELECT
    source,
    delivery_id,
    lines[1] AS found,
    lines[2:] AS records,
    coalesce(
        well_quoted
        AND list_has_all(lines[1], declared)
        AND list_unique([len(line) FOR line IN lines]) = 1,
        false
    ) AS readable
FROM split
JOIN {{declared_columns}} USING (source)
