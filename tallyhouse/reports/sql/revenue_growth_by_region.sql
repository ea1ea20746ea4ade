-- Uses: sales
WITH months AS (SELECT region, month_start, sum(amount) AS total FROM sales GROUP BY ALL)
SELECT
    now.region, now.month_start, now.total::DOUBLE AS revenue,
    m.total::DOUBLE AS prev_month_revenue,
    round((100 * (now.total - m.total) / m.total)::DECIMAL(30, 10), 2)::DOUBLE AS month_growth_pct,
    y.total::DOUBLE AS prev_year_revenue,
    round((100 * (now.total - y.total) / y.total)::DECIMAL(30, 10), 2)::DOUBLE AS year_growth_pct
FROM months now
LEFT JOIN months m
    ON m.region IS NOT DISTINCT FROM now.region AND m.month_start = now.month_start - INTERVAL 1 MONTH
LEFT JOIN months y
    ON y.region IS NOT DISTINCT FROM now.region AND y.month_start = now.month_start - INTERVAL 1 YEAR
