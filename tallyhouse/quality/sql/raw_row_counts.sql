SELECT upper(name) AS tbl, n
FROM (VALUES
    ('raw_orders', (SELECT count(*) FROM raw_orders)),
    ('raw_products', (SELECT count(*) FROM raw_products)),
    ('raw_customers', (SELECT count(*) FROM raw_customers)),
    ('raw_web_events', (SELECT count(*) FROM raw_web_events))
) AS counts(name, n)
