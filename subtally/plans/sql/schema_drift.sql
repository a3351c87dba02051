WITH headers AS (
    SELECT 'feed_a' AS source, delivery_id, found FROM {{json_deliveries}} WHERE len(events) > 0
    UNION ALL
    SELECT source, delivery_id, found FROM {{csv_deliveries}} WHERE found IS NOT NULL
),
names AS (
    SELECT *, unnest(list_distinct(found || declared)) AS column_name
    FROM headers
    JOIN {{declared_columns}} USING (source)
)
SELECT source, delivery_id, column_name, if(column_name IN found, 'extra', 'missing') AS drift
FROM names
WHERE (column_name IN found) <> (column_name IN declared)
