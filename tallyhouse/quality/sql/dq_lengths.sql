-- Uses: raw_cells
SELECT table_name, column_name, max_allowed,
    count(*) FILTER (length(cell) > max_allowed) AS violations, max(length(cell))::INTEGER AS longest
FROM (VALUES
    ('raw_orders', 'order_id', 20), ('raw_orders', 'customer_id', 20), ('raw_orders', 'product_id', 20),
    ('raw_orders', 'order_status', 20), ('raw_orders', 'shipping_region', 50),
    ('raw_orders', 'payment_method', 30),
    ('raw_products', 'product_id', 20), ('raw_products', 'product_name', 200), ('raw_products', 'category', 50),
    ('raw_products', 'sub_category', 100), ('raw_products', 'price_tier', 20),
    ('raw_products', 'supplier_id', 20),
    ('raw_customers', 'customer_id', 20), ('raw_customers', 'email', 200), ('raw_customers', 'first_name', 100),
    ('raw_customers', 'last_name', 100), ('raw_customers', 'region', 50), ('raw_customers', 'segment', 20),
    ('raw_web_events', 'event_id', 50), ('raw_web_events', 'customer_id', 20),
    ('raw_web_events', 'product_id', 20), ('raw_web_events', 'event_type', 30),
    ('raw_web_events', 'session_id', 20), ('raw_web_events', 'device', 20), ('raw_web_events', 'page_url', 500)
) AS limits(table_name, column_name, max_allowed)
LEFT JOIN raw_cells USING (table_name, column_name)
GROUP BY ALL
