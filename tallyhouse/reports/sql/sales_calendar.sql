-- Uses: sales
WITH days AS (
    SELECT day::DATE AS full_date, count(order_id) AS total_orders, ifnull(sum(amount), 0) AS total
    FROM generate_series(DATE '2023-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS calendar(day)
    LEFT JOIN sales ON order_date = day
    GROUP BY day
)
SELECT
    strftime(d.full_date, '%Y%m%d')::BIGINT AS date_key, d.full_date, year(d.full_date)::INTEGER AS year,
    quarter(d.full_date)::INTEGER AS quarter, month(d.full_date)::INTEGER AS month,
    strftime(d.full_date, '%b') AS month_name, week(d.full_date)::INTEGER AS week_of_year,
    dayofweek(d.full_date)::INTEGER AS day_of_week, strftime(d.full_date, '%a') AS day_name,
    isodow(d.full_date) > 5 AS is_weekend, false AS is_holiday, d.total_orders, d.total::DOUBLE AS revenue,
    earlier.total::DOUBLE AS revenue_52_weeks_before,
    CASE WHEN d.full_date <= (SELECT max(order_date) FROM sales)
        THEN round((100 * (d.total - earlier.total) / nullif(earlier.total, 0))::DECIMAL(30, 10), 2)::DOUBLE
    END AS growth_pct
FROM days d
LEFT JOIN days earlier ON earlier.full_date = d.full_date - 364
