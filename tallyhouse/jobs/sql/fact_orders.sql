-- Uses: linked_orders
SELECT order_id, date_key, geography_key, quantity, unit_price, discount_pct, revenue,
    margin::DOUBLE AS gross_margin, order_status, payment_method, _loaded_at
FROM linked_orders
