-- Uses: linked_orders
SELECT
    supplier_id, count(*) AS total_orders, count(DISTINCT product_id) AS product_count,
    count(*) FILTER (order_status = 'RETURNED') AS returned_orders,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_orders,
    ifnull(sum(amount) FILTER (order_status IN ('RETURNED', 'CANCELLED')), 0)::DOUBLE AS lost_revenue,
    returned_orders / nullif(total_orders - cancelled_orders, 0) AS return_rate
FROM linked_orders
GROUP BY supplier_id
