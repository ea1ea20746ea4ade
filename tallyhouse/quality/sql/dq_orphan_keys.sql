-- Uses: linked_orders
SELECT dimension, missing_value, count(*) AS order_count, sum(amount)::DOUBLE AS revenue
FROM (
    SELECT 'customer' AS dimension, customer_id AS missing_value, amount
        FROM linked_orders WHERE known_customer IS NULL
    UNION ALL SELECT 'product', product_id, amount FROM linked_orders WHERE known_product IS NULL
    UNION ALL SELECT 'date', order_date::VARCHAR, amount
        FROM linked_orders WHERE order_date IS NULL OR year(order_date) NOT BETWEEN 2023 AND 2025
    UNION ALL SELECT 'geography', shipping_region, amount FROM linked_orders WHERE geography_key IS NULL
)
GROUP BY ALL
