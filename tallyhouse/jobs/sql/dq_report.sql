-- Uses: dq_not_null, dq_lengths, dq_unique_keys, linked_orders, scd2_customers, scd2_products
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'not_null' AS check_name, table_name, column_name, violations FROM dq_not_null
    UNION ALL SELECT 'max_length', table_name, column_name, violations FROM dq_lengths
    UNION ALL
    SELECT 'unique', name, business_key, (SELECT count(*) FROM dq_unique_keys WHERE table_name = name)
    FROM (VALUES
        ('raw_orders', 'order_id'), ('raw_products', 'product_id'),
        ('raw_customers', 'customer_id'), ('raw_web_events', 'event_id')
    ) AS keys(name, business_key)
    UNION ALL SELECT 'unique', 'fact_orders', 'order_id', count(*)
        FROM (SELECT 1 FROM linked_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL SELECT 'unique', 'dim_customers', 'customer_id', count(*)
        FROM (SELECT 1 FROM scd2_customers WHERE _is_current GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'unique', 'dim_products', 'product_id', count(*)
        FROM (SELECT 1 FROM scd2_products WHERE _is_current GROUP BY product_id HAVING count(*) > 1)
    UNION ALL SELECT 'relationship', 'fact_orders', 'customer_key', count(*)
        FROM linked_orders WHERE known_customer IS NULL
    UNION ALL SELECT 'relationship', 'fact_orders', 'product_key', count(*)
        FROM linked_orders WHERE known_product IS NULL
    UNION ALL SELECT 'relationship', 'fact_orders', 'date_key', count(*)
        FROM linked_orders WHERE order_date IS NULL OR year(order_date) NOT BETWEEN 2023 AND 2025
    UNION ALL SELECT 'relationship', 'fact_orders', 'geography_key', count(*)
        FROM linked_orders WHERE geography_key IS NULL
)
