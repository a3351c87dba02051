FROM {{unified_events}}
