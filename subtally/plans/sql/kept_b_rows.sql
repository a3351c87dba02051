-- The raw row that is kept for each event of the CSV platform.
WITH versions AS (
    SELECT * REPLACE (
        ts::TIMESTAMP AS ts,
        signup_ts::TIMESTAMP AS signup_ts,
        if(isfinite(price), price, NULL) AS price,
        if(isfinite(tax), tax, NULL) AS tax
    )
    FROM raw_b_events
)
SELECT DISTINCT ON (id) *
FROM versions
ORDER BY ts DESC NULLS LAST, COLUMNS(*) NULLS LAST
