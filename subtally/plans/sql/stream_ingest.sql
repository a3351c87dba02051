SELECT
    'feed_a' AS source, delivery_id, record_no,
    event_id, event_timestamp, event_type, customer_uuid, currency, amount
FROM {{ingest_feed_a}}
UNION ALL
SELECT 'feed_b', delivery_id, record_no, id, ts, type, cid, ccy, price FROM {{ingest_feed_b}}
