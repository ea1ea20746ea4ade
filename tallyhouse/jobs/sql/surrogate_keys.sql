-- Uses: valid_orders
SELECT order_id, row_number() OVER (ORDER BY load_no, order_id) AS order_key, load_no
FROM (SELECT order_id, CASE WHEN _loaded_at >= '2024-07-01' THEN 2 ELSE 1 END AS load_no FROM valid_orders)
