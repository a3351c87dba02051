-- The JSON deliveries that hold a list of objects, with the field names found in any of them.
WITH documents AS (
    SELECT delivery_id, try_cast(body AS JSON) AS document FROM feed_a_payloads
),
lists AS (
    SELECT delivery_id, json_extract(document, '$.events[*]') AS events
    FROM documents
    WHERE json_type(document, '$.events') = 'ARRAY'
)
SELECT *, list_distinct(flatten([json_keys(event) FOR event IN events])) AS found
FROM lists
WHERE len([event FOR event IN events IF json_type(event) <> 'OBJECT']) = 0
