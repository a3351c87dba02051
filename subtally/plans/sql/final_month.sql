-- The month of the latest lifecycle event.
SELECT max(event_month) FROM {{lifecycle_events}}
