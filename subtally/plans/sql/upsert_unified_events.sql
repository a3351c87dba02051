WITH all_a AS {{all_a_rows}}, all_b AS {{all_b_rows}},
earlier AS {{unified_events}},
merged AS (
    WITH raw_a_events AS (FROM all_a), raw_b_events AS (FROM all_b) FROM {{unified_events}}
)
SELECT
    merged.*,
    CASE
        WHEN earlier.platform IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM merged THEN 'updated'
        ELSE 'unchanged'
    END AS change_type
FROM merged
LEFT JOIN earlier
    ON earlier.platform = merged.platform AND earlier.event_id IS NOT DISTINCT FROM merged.event_id
