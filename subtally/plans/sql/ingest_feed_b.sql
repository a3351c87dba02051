WITH records AS (
    SELECT delivery_id, record_no, map(list(name), list(text)) AS f
    FROM {{csv_fields}}
    JOIN {{accepted_deliveries}} USING (source, delivery_id)
    WHERE source = 'feed_b'
    GROUP BY ALL
)
SELECT
    delivery_id,
    record_no,
    f['id'] AS id,
    timezone(region, f['ts']::TIMESTAMP)::TIMESTAMP AS ts,
    f['type'] AS type,
    f['cid'] AS cid,
    f['mail'] AS mail,
    timezone(region, f['signup_ts']::TIMESTAMP)::TIMESTAMP AS signup_ts,
    f['ctry'] AS ctry,
    f['state'] AS state,
    f['zip'] AS zip,
    f['plan'] AS plan,
    f['ccy'] AS ccy,
    f['price']::DOUBLE AS price,
    f['tax']::DOUBLE AS tax,
    f['vat_id'] AS vat_id,
    f['campaign_src'] AS campaign_src,
    f['utm_medium'] AS utm_medium,
    f['utm_campaign'] AS utm_campaign,
    f['browser'] AS browser,
    f['os'] AS os,
    f['screen_res'] AS screen_res,
    f['lang'] AS lang,
    tz,
    CASE lower(f['legacy_flag']) WHEN 'true' THEN true WHEN 'false' THEN false END AS legacy_flag,
    f['migrated_from'] AS migrated_from,
    f['batch_id'] AS batch_id,
    f['row_hash'] AS row_hash
FROM records
JOIN {{zone_regions}} ON f['tz'] = tz
