-- Uses: sales, stg_web_events
SELECT order_id, revenue, count(event_id) OVER (PARTITION BY order_id) AS touch_count,
    event_id, event_type, event_ts, device
FROM sales s
LEFT JOIN (FROM stg_web_events WHERE event_type IN ('page_view', 'search')) e
    ON e.customer_id = s.customer_id AND event_ts BETWEEN order_ts - INTERVAL 168 HOUR AND order_ts
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_ts DESC, event_id DESC) = 1
