-- Uses: valid_orders, scd2_customers, scd2_products
SELECT
    dimension, date_trunc('month', order_date)::DATE AS month_start, count(*) AS order_count,
    sum(amount)::DOUBLE AS revenue, max(epoch_us(known_from) - epoch_us(order_ts)) / 1e6 / 3600 AS longest_wait_hours
FROM (
    SELECT *, 'customer' AS dimension,
        (SELECT min(_valid_from) FROM scd2_customers c WHERE c.customer_id = o.customer_id) AS known_from
    FROM valid_orders o
    UNION ALL
    SELECT *, 'product', (SELECT min(_valid_from) FROM scd2_products p WHERE p.product_id = o.product_id)
    FROM valid_orders o
)
WHERE order_ts < known_from
GROUP BY ALL
