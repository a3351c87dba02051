SELECT DISTINCT ON (platform, customer_uuid)
    platform, customer_uuid, status, event_id, event_timestamp, subscription_type, renewal_period,
    if(status = 'subscribed', event_month + to_months(if(renewal_period = 'yearly', 11, 0)), NULL)
        AS paid_through_month
FROM {{lifecycle_events}}
ORDER BY event_no DESC
