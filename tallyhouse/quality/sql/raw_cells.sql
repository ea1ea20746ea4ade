-- Every value of RAW as text, with its table, its column and its row's load stamp.
SELECT 'raw_orders' AS table_name, *
FROM (SELECT _loaded_at AS stamp, COLUMNS(*)::VARCHAR FROM raw_orders)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE stamp)))
UNION ALL
SELECT 'raw_products', *
FROM (SELECT _loaded_at AS stamp, COLUMNS(*)::VARCHAR FROM raw_products)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE stamp)))
UNION ALL
SELECT 'raw_customers', *
FROM (SELECT _loaded_at AS stamp, COLUMNS(*)::VARCHAR FROM raw_customers)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE stamp)))
UNION ALL
SELECT 'raw_web_events', *
FROM (SELECT _loaded_at AS stamp, COLUMNS(*)::VARCHAR FROM raw_web_events)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE stamp)))
