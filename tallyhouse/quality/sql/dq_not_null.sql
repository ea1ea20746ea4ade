-- Uses: raw_cells
SELECT r.*, count(c.column_name) AS violations, min(stamp) AS first_loaded_at, max(stamp) AS last_loaded_at
FROM (VALUES
    ('raw_orders', 'order_id'), ('raw_orders', 'customer_id'), ('raw_orders', 'product_id'),
    ('raw_products', 'product_id'),
    ('raw_customers', 'customer_id'), ('raw_customers', 'email'),
    ('raw_web_events', 'event_id')
) AS r(table_name, column_name)
LEFT JOIN raw_cells c ON c.table_name = r.table_name AND c.column_name = r.column_name AND cell IS NULL
GROUP BY ALL
