SELECT
    id AS event_id,
    ts AS event_timestamp,
    coalesce(
        MAP {
            'NEW': 'SUBSCRIPTION_STARTED',
            'RENEW': 'SUBSCRIPTION_RENEWED',
            'CANCEL': 'SUBSCRIPTION_CANCELLED'
        }[upper(type)],
        upper(type)
    ) AS event_type,
    cid AS customer_uuid,
    mail AS customer_email,
    signup_ts AS customer_created_at,
    if(ctry <> '', ctry, 'unknown') AS country_code,
    state AS region,
    NULL::VARCHAR AS city,
    zip AS postal_code,
    coalesce([tier FOR tier IN ['premium', 'standard'] IF tier IN plan][1], 'unknown')
        AS subscription_type,
    coalesce([period FOR period IN ['monthly', 'yearly'] IF period IN plan][1], 'unknown')
        AS renewal_period,
    upper(ccy) AS currency,
    price AS amount,
    tax AS tax_amount,
    NULL::VARCHAR AS discount_code,
    NULL::VARCHAR AS affiliate_id,
    browser AS device_type,
    NULL::VARCHAR AS app_version,
    NULL::VARCHAR AS session_id,
    NULL::VARCHAR AS internal_ref,
    'completed' AS processing_status,
    'fenster' AS platform
FROM {{kept_b_rows}}
