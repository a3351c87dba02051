WITH RECURSIVE accounts AS (
    SELECT
        cid,
        first(migrated_from ORDER BY ts DESC NULLS LAST, migrated_from) FILTER (migrated_from <> '')
            AS predecessor
    FROM raw_b_events
    WHERE cid IS NOT NULL
    GROUP BY ALL
),
links AS (SELECT cid AS reached, predecessor FROM accounts WHERE predecessor IS NOT NULL),
walks AS (
    SELECT cid, cid AS reached FROM accounts
    UNION
    SELECT cid, predecessor FROM walks JOIN links USING (reached)
),
ends AS (
    SELECT cid, max(reached) FILTER (predecessor IS NULL) AS origin_id, count(*) - 1 AS steps
    FROM walks
    LEFT JOIN links USING (reached)
    GROUP BY ALL
)
SELECT
    cid, predecessor, origin_id,
    if(origin_id IS NULL, NULL, steps) AS hops,
    origin_id IS NULL AS in_loop
FROM accounts
JOIN ends USING (cid)
