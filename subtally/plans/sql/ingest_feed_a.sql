WITH records AS (
    SELECT delivery_id, record_no, map(list(name), list(text)) AS f
    FROM {{json_fields}}
    WHERE delivery_id IN (SELECT delivery_id FROM {{accepted_deliveries}} WHERE source = 'feed_a')
    GROUP BY ALL
)
SELECT
    delivery_id,
    record_no,
    f['event_id'] AS event_id,
    f['affiliate_id'] AS affiliate_id,
    f['event_timestamp']::TIMESTAMPTZ::TIMESTAMP AS event_timestamp,
    f['event_type'] AS event_type,
    f['customer_uuid'] AS customer_uuid,
    f['customer_email'] AS customer_email,
    f['customer_created_at']::TIMESTAMPTZ::TIMESTAMP AS customer_created_at,
    f['country_code'] AS country_code,
    f['region'] AS region,
    f['city'] AS city,
    f['postal_code'] AS postal_code,
    f['subscription_type'] AS subscription_type,
    f['renewal_period'] AS renewal_period,
    f['currency'] AS currency,
    f['amount']::DOUBLE AS amount,
    f['tax_amount']::DOUBLE AS tax_amount,
    f['discount_code'] AS discount_code,
    f['device_type'] AS device_type,
    f['app_version'] AS app_version,
    f['session_id'] AS session_id,
    f['internal_ref'] AS internal_ref,
    f['processing_status'] AS processing_status
FROM records
