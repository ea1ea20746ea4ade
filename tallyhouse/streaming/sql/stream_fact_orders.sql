-- Uses: linked_orders
SELECT order_id, customer_id, product_id, date_key, geography_key, quantity, revenue,
    margin::DOUBLE AS gross_margin, order_status, _loaded_at
FROM linked_orders
