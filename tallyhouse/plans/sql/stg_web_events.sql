SELECT DISTINCT ON (event_id)
    * REPLACE (lower(trim(event_type, ' ')) AS event_type, lower(trim(device, ' ')) AS device)
FROM raw_web_events
ORDER BY _loaded_at DESC
