-- Uses: daily_revenue_trend
WITH baselines AS (
    SELECT d.region, d.full_date, d.total_orders,
        median(b.total_orders::DOUBLE) AS expected_orders, greatest(mad(b.total_orders::DOUBLE), 1) AS spread
    FROM daily_revenue_trend d
    JOIN daily_revenue_trend b
        ON b.region IS NOT DISTINCT FROM d.region AND d.full_date - b.full_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
    HAVING count(*) = 8
)
SELECT *, CASE WHEN total_orders > expected_orders THEN 'spike' ELSE 'drop' END AS direction
FROM baselines
WHERE abs(total_orders - expected_orders) > 5 * spread
