-- Uses: valid_orders
SELECT order_id, customer_id, product_id, order_date, date_key, quantity, unit_price, discount_pct, revenue,
    order_status, shipping_region, payment_method, _loaded_at
FROM valid_orders
