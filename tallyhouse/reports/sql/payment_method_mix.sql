-- Uses: linked_orders
SELECT
    year, quarter, region_group, payment_method, count(*) AS total_orders,
    count(*) FILTER (order_status IN ('RETURNED', 'CANCELLED')) AS lost_orders, sum(earned)::DOUBLE AS revenue,
    sum(earned) / nullif(sum(sum(earned)) OVER (PARTITION BY year, quarter, region_group), 0) AS revenue_share
FROM (
    SELECT *, year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter,
        if(is_sale, amount, 0) AS earned
    FROM linked_orders
)
WHERE year BETWEEN 2023 AND 2025
GROUP BY year, quarter, region_group, payment_method
