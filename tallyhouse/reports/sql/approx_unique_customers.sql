-- Uses: sales
SELECT grain, period_start, grouping(region) = 1 AS all_regions, region,
    count(*) AS total_orders, count(DISTINCT customer_id) AS approx_customers
FROM (
    SELECT 'month' AS grain, month_start AS period_start, region, customer_id FROM sales
    UNION ALL SELECT 'quarter', date_trunc('quarter', order_date)::DATE, region, customer_id FROM sales
    UNION ALL SELECT 'year', date_trunc('year', order_date)::DATE, region, customer_id FROM sales
    UNION ALL SELECT 'all', NULL, region, customer_id FROM sales
)
GROUP BY grain, period_start, ROLLUP (region)
