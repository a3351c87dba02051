SELECT 'feed_a' AS source, event_id, event_timestamp AS event_time, currency, amount
FROM {{ingest_feed_a}}
UNION ALL
SELECT 'feed_b', id, ts, ccy, price FROM {{ingest_feed_b}}
UNION ALL
SELECT 'rates', NULL, date, currency, rate_to_eur FROM {{ingest_rates}}
