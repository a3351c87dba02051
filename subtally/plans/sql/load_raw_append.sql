FROM {{load_raw_refresh}}
UNION ALL
SELECT 'feed_a', event_id, event_timestamp::TIMESTAMP, currency, amount FROM raw_a_events
UNION ALL
SELECT 'feed_b', id, ts::TIMESTAMP, ccy, price FROM raw_b_events
UNION ALL
SELECT 'rates', NULL, date::TIMESTAMP, currency, rate_to_eur FROM raw_rates
