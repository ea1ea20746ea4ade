-- Every row of RAW with its business key, its content without the load stamp, and whether it came late.
SELECT 'raw_orders' AS table_name, order_id AS key_value, _loaded_at,
    to_json(struct_pack(*COLUMNS(* EXCLUDE _loaded_at))) AS content,
    ifnull(_loaded_at > order_date + INTERVAL 48 HOUR, false) AS is_late
FROM raw_orders
UNION ALL
SELECT 'raw_products', product_id, _loaded_at, to_json(struct_pack(*COLUMNS(* EXCLUDE _loaded_at))), NULL
FROM raw_products
UNION ALL
SELECT 'raw_customers', customer_id, _loaded_at, to_json(struct_pack(*COLUMNS(* EXCLUDE _loaded_at))), NULL
FROM raw_customers
UNION ALL
SELECT 'raw_web_events', event_id, _loaded_at, to_json(struct_pack(*COLUMNS(* EXCLUDE _loaded_at))),
    ifnull(_loaded_at > event_ts + INTERVAL 48 HOUR, false)
FROM raw_web_events
