-- Uses: sales, fact_orders_point_in_time
SELECT
    basis, segment, count(*) AS total_orders, count(DISTINCT customer_id) AS customers,
    sum(amount)::DOUBLE AS revenue, sum(margin)::DOUBLE AS gross_margin,
    round(avg(amount)::DECIMAL(30, 10), 2)::DOUBLE AS avg_order_value,
    round((100 * sum(margin) / sum(amount))::DECIMAL(30, 10), 2)::DOUBLE AS gross_margin_pct
FROM (
    SELECT 'current' AS basis, segment, customer_id, amount, margin FROM sales
    UNION ALL
    SELECT 'at_order', at_sale.segment, customer_id, amount, margin
    FROM sales JOIN fact_orders_point_in_time at_sale USING (order_id)
)
GROUP BY ALL
