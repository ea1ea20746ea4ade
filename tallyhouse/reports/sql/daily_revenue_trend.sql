-- Uses: sales
WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS full_date FROM sales
), series AS (
    SELECT r.region, full_date, count(order_id) AS total_orders, ifnull(sum(amount), 0) AS total
    FROM (SELECT region, unnest((SELECT list(full_date) FROM days)) AS full_date FROM sales GROUP BY region) r
    LEFT JOIN sales s ON s.region IS NOT DISTINCT FROM r.region AND s.order_date = full_date
    GROUP BY ALL
)
SELECT
    region, full_date, total_orders, total::DOUBLE AS revenue,
    sum(total) OVER (PARTITION BY region ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING)::DOUBLE AS revenue_7d,
    sum(total) OVER (PARTITION BY region ORDER BY full_date RANGE INTERVAL 27 DAYS PRECEDING)::DOUBLE AS revenue_28d,
    sum(total) OVER (PARTITION BY region, year(full_date) ORDER BY full_date)::DOUBLE AS revenue_ytd
FROM series
