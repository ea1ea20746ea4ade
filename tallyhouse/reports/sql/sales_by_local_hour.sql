-- Uses: sales
SELECT
    region, day_of_week, local_hour, day_of_week IN (0, 6) AS is_weekend,
    count(*) AS total_orders, sum(amount)::DOUBLE AS revenue,
    sum(amount) / sum(sum(amount)) OVER (PARTITION BY region) AS revenue_share
FROM (
    SELECT region, amount, timezone(timezone, timezone('UTC', order_ts)) AS clock,
        dayofweek(clock)::INTEGER AS day_of_week, hour(clock)::INTEGER AS local_hour
    FROM sales
    WHERE region IS NOT NULL
)
GROUP BY region, day_of_week, local_hour
