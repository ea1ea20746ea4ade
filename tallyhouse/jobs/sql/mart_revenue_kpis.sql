-- Uses: sales
SELECT
    year(month_start)::INTEGER AS year,
    quarter(month_start)::INTEGER AS quarter,
    month(month_start)::INTEGER AS month,
    strftime(month_start, '%b') AS month_name,
    geography_key,
    count(*) AS total_orders,
    count(DISTINCT known_customer) AS unique_customers,
    sum(amount)::DOUBLE AS total_revenue,
    sum(margin)::DOUBLE AS total_gross_margin,
    round(avg(amount)::DECIMAL(30, 10), 2)::DOUBLE AS avg_order_value,
    round((100 * sum(margin) / sum(amount))::DECIMAL(30, 10), 2)::DOUBLE AS gross_margin_pct,
    sum(quantity)::BIGINT AS total_units_sold
FROM sales
GROUP BY month_start, geography_key
