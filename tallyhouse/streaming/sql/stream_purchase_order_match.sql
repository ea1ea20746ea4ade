WITH purchases AS (
    FROM raw_web_events WHERE lower(trim(event_type, ' ')) = 'purchase'
), matches AS (
    SELECT DISTINCT event_id, order_id
    FROM purchases
    JOIN raw_orders USING (customer_id, product_id)
    WHERE product_id <> 'UNKNOWN'
        AND order_date BETWEEN event_ts - INTERVAL 10 MINUTE AND event_ts + INTERVAL 10 MINUTE
)
SELECT event_id, order_id, order_id IS NOT NULL AS matched
FROM (SELECT DISTINCT event_id FROM purchases)
LEFT JOIN matches USING (event_id)
