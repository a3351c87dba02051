-- The event facts of starts and renewals.
FROM {{event_facts}} WHERE event_type IN ('SUBSCRIPTION_STARTED', 'SUBSCRIPTION_RENEWED')
