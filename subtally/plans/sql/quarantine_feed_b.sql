WITH judged AS (
    SELECT delivery_id, record_no, name, text,
        CASE
            WHEN name = 'tz' AND (text IS NULL OR text NOT IN (SELECT tz FROM {{zone_regions}}))
                THEN 'bad_zone'
            WHEN name IN ('price', 'tax') AND NOT regexp_full_match(text, number) THEN 'bad_number'
        END AS reason
    FROM {{csv_fields}}, {{field_patterns}}
    WHERE source = 'feed_b'
    UNION ALL
    SELECT delivery_id, record_no, name, text,
        CASE
            WHEN clock IS NULL THEN 'bad_time'
            WHEN region IS NULL THEN NULL
            WHEN len(instants) = 0 THEN 'skipped_time'
            WHEN len(instants) > 1 THEN 'repeated_time'
        END
    FROM {{local_times}}
    WHERE text IS NOT NULL
)
SELECT delivery_id, record_no, name AS column_name, text AS raw_value, reason
FROM judged
WHERE reason IS NOT NULL
