-- The deliveries of each source that have no fault, with their number of records.
WITH csv AS (FROM {{csv_deliveries}} WHERE readable),
bad_rates AS (
    SELECT delivery_id
    FROM {{csv_fields}}, {{field_patterns}}
    WHERE source = 'rates' AND text IS NOT NULL AND NOT CASE name
        WHEN 'rate_to_eur' THEN regexp_full_match(text, number)
        WHEN 'date'
            THEN regexp_full_match(text, instant) AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
    END
)
SELECT source, delivery_id, len(events) AS rows_landed
FROM {{json_deliveries}}, {{declared_columns}}
WHERE source = 'feed_a'
    AND (len(events) = 0 OR list_has_all(found, declared))
    AND delivery_id NOT IN (SELECT delivery_id FROM {{json_fields}} WHERE NOT valid)
UNION ALL
SELECT source, delivery_id, len(records)
FROM csv
WHERE source = 'feed_b' AND delivery_id NOT IN (SELECT delivery_id FROM {{quarantine_feed_b}})
UNION ALL
SELECT source, delivery_id, len(records)
FROM csv
WHERE source = 'rates' AND delivery_id NOT IN (FROM bad_rates)
