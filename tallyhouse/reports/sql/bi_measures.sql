-- Uses: sales
SELECT
    grouping(region) = 1 AS is_total, region, count(*) AS total_orders, sum(amount)::DOUBLE AS total_revenue,
    round(avg(amount)::DECIMAL(30, 10), 2)::DOUBLE AS avg_order_value,
    round((100 * sum(margin) / sum(amount))::DECIMAL(30, 10), 2)::DOUBLE AS gross_margin_pct
FROM sales
GROUP BY ROLLUP (region)
