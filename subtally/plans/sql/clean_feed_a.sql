SELECT
    * REPLACE (
        upper(event_type) AS event_type,
        if(country_code <> '', country_code, 'unknown') AS country_code,
        lower(subscription_type) AS subscription_type,
        lower(renewal_period) AS renewal_period,
        if(currency = 'Euro', 'EUR', upper(currency)) AS currency,
        'COMPLETED' AS processing_status
    ),
    'apfel' AS platform
FROM {{kept_a_rows}}
