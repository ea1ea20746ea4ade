WITH marked AS (
    SELECT *, (event_ts <= lag(event_ts) OVER timeline + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM (SELECT DISTINCT event_id, customer_id, event_ts FROM raw_web_events)
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY event_ts, event_id)
)
SELECT customer_id, min(event_ts) AS visit_start, max(event_ts) AS visit_end, count(*) AS event_count
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) AS visit_no
    FROM marked
)
GROUP BY customer_id, visit_no
