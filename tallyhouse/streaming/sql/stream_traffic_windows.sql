SELECT
    window_start, window_start + INTERVAL 1 HOUR AS window_end, lower(trim(device, ' ')) AS device,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT event_id) FILTER (lower(trim(event_type, ' ')) = 'purchase') AS purchases
FROM (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM raw_web_events
    WHERE event_ts IS NOT NULL
)
GROUP BY ALL
