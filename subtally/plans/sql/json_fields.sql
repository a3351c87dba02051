-- One row per field of each JSON event, with its text and whether that is valid.
WITH records AS (
    SELECT delivery_id, generate_subscripts(events, 1)::INT AS record_no, unnest(events) AS event
    FROM {{json_deliveries}}
),
fields AS (
    SELECT delivery_id, record_no, name, nullif(json_extract_string(event, name), '') AS text
    FROM records,
        (SELECT unnest(declared) AS name FROM {{declared_columns}} WHERE source = 'feed_a')
)
SELECT
    fields.*,
    CASE
        WHEN text IS NULL THEN true
        WHEN name IN ('amount', 'tax_amount') THEN regexp_full_match(text, number)
        WHEN name IN ('event_timestamp', 'customer_created_at')
            THEN regexp_full_match(text, instant) AND try_cast(text AS TIMESTAMPTZ) IS NOT NULL
        ELSE true
    END AS valid
FROM fields, {{field_patterns}}
