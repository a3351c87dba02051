WITH typed AS (
    SELECT
        sent,
        [
            if(regexp_full_match(text, instant), try_cast(text AS TIMESTAMPTZ)::TIMESTAMP, NULL)
            FOR text IN [sent.event_timestamp, sent.customer_created_at]
        ] AS times,
        [
            if(regexp_full_match(text, number), try_cast(text AS DOUBLE), NULL)
            FOR text IN [sent.amount, sent.tax_amount]
        ] AS numbers
    FROM feed_a_export AS sent, {{field_patterns}}
),
judged AS (
    SELECT *, nullif(concat_ws(
        ',',
        if(sent.event_timestamp <> '' AND times[1] IS NULL, 'event_timestamp', NULL),
        if(sent.customer_created_at <> '' AND times[2] IS NULL, 'customer_created_at', NULL),
        if(sent.amount <> '' AND numbers[1] IS NULL, 'amount', NULL),
        if(sent.tax_amount <> '' AND numbers[2] IS NULL, 'tax_amount', NULL)
    ), '') AS bad_columns
    FROM typed
)
SELECT
    nullif(sent.event_id, '') AS event_id,
    times[1] AS event_timestamp,
    times[2] AS customer_created_at,
    numbers[1] AS amount,
    numbers[2] AS tax_amount,
    bad_columns IS NOT NULL AS quarantined,
    bad_columns
FROM judged
