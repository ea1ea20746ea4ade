-- Uses: stg_web_events, valid_orders
SELECT
    event_id, customer_id, product_id, event_ts,
    (
        SELECT unit_price FROM raw_products p
        WHERE p.product_id = e.product_id AND p._loaded_at <= e.event_ts
        ORDER BY p._loaded_at DESC LIMIT 1
    ) AS list_price
FROM stg_web_events e
WHERE event_type = 'add_to_cart' AND customer_id IS NOT NULL AND event_ts IS NOT NULL AND product_id <> 'UNKNOWN'
    AND NOT EXISTS (
        FROM valid_orders o
        WHERE o.customer_id = e.customer_id AND o.product_id = e.product_id
            AND o.order_ts BETWEEN e.event_ts AND e.event_ts + INTERVAL 168 HOUR
    )
