-- The raw row that is kept for each event of the JSON platform.
WITH completed AS (
    SELECT * REPLACE (
        event_timestamp::TIMESTAMP AS event_timestamp,
        customer_created_at::TIMESTAMP AS customer_created_at,
        if(isfinite(amount), amount, NULL) AS amount,
        if(isfinite(tax_amount), tax_amount, NULL) AS tax_amount
    )
    FROM raw_a_events
    WHERE processing_status ILIKE 'completed'
)
SELECT DISTINCT ON (event_id) *
FROM completed
ORDER BY event_timestamp DESC NULLS LAST, COLUMNS(*) NULLS LAST
