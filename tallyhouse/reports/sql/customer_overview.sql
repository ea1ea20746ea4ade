-- Uses: sales, scd2_customers, stg_web_events
SELECT
    customer_id, segment, ifnull(sale_count, 0) AS total_orders, ifnull(spent, 0)::DOUBLE AS revenue,
    last_order_date, ifnull(return_count, 0) AS returned_orders, top_category,
    ifnull(events, 0) AS event_count, ifnull(sessions, 0) AS session_count, last_event_ts
FROM scd2_customers
LEFT JOIN (
    SELECT customer_id, count(*) AS sale_count, sum(amount) AS spent, max(order_date) AS last_order_date
    FROM sales GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS return_count FROM valid_orders WHERE order_status = 'RETURNED' GROUP BY ALL
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, category AS top_category
    FROM sales WHERE category IS NOT NULL GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(amount) DESC, category) = 1
) USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS events, count(DISTINCT session_id) AS sessions, max(event_ts) AS last_event_ts
    FROM stg_web_events GROUP BY ALL
) USING (customer_id)
WHERE _is_current
