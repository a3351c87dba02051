-- Each local time of the CSV platform, with all the instants at which its zone's clock shows it.
WITH fields AS (FROM {{csv_fields}} WHERE source = 'feed_b'),
zones AS (
    SELECT delivery_id, record_no, region, coalesce(region, text) AS zone_name
    FROM fields
    LEFT JOIN {{zone_regions}} ON text = tz
    WHERE name = 'tz'
),
clocks AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(text, local_time) THEN try_cast(text AS TIMESTAMP) END AS clock,
        CASE
            WHEN zone_name IN (
                SELECT name FROM pg_timezone_names() WHERE name = 'UTC' OR name LIKE '%/%'
            ) THEN zone_name
        END AS usable
    FROM fields
    JOIN zones USING (delivery_id, record_no), {{field_patterns}}
    WHERE name IN ('ts', 'signup_ts')
)
SELECT
    *,
    list_distinct([
        candidate::TIMESTAMP
        FOR candidate IN [
            timezone(usable, clock + to_hours(shift)) - to_hours(shift) FOR shift IN [-48, 0, 48]
        ]
        IF timezone(usable, candidate) = clock
    ]) AS instants
FROM clocks
