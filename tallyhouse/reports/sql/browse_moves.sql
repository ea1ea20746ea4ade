-- Each product page view with the product viewed just before it in the session, if that was another one.
-- Uses: stg_web_events
SELECT
    nullif(lag(product_id) OVER (PARTITION BY session_id ORDER BY event_ts, event_id), product_id) AS source,
    product_id AS target
FROM stg_web_events
WHERE event_type = 'page_view' AND session_id IS NOT NULL AND event_ts IS NOT NULL AND product_id <> 'UNKNOWN'
