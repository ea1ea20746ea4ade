-- Uses: stg_web_events
WITH marked AS (
    SELECT *, (event_ts <= lag(event_ts) OVER timeline + INTERVAL 30 MINUTE) IS NOT TRUE AS opens
    FROM stg_web_events
    WHERE customer_id IS NOT NULL AND event_ts IS NOT NULL
    WINDOW timeline AS (PARTITION BY customer_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id) AS visit_no
    FROM marked
)
SELECT
    customer_id, visit_no, min(event_ts) AS visit_start, max(event_ts) AS visit_end,
    count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases,
    first(page_url ORDER BY event_ts, event_id) AS entry_url, last(page_url ORDER BY event_ts, event_id) AS exit_url
FROM numbered
GROUP BY ALL
