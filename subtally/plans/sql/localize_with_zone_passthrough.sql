SELECT delivery_id, record_no, ids.text AS id, zone_name,
    max(instants[1]) FILTER (times.name = 'ts' AND len(instants) = 1) AS ts,
    max(instants[1]) FILTER (times.name = 'signup_ts' AND len(instants) = 1) AS signup_ts
FROM {{local_times}} AS times
JOIN {{csv_fields}} AS ids USING (source, delivery_id, record_no)
WHERE ids.name = 'id'
GROUP BY ALL
