-- Uses: sales
SELECT
    category, count(*) AS total_orders, sum(quantity)::BIGINT AS units_sold,
    sum(amount)::DOUBLE AS revenue, sum(margin)::DOUBLE AS gross_margin,
    round((100 * sum(margin) / sum(amount))::DECIMAL(30, 10), 2)::DOUBLE AS gross_margin_pct,
    CASE WHEN count(margin) > 0 THEN rank() OVER (ORDER BY sum(margin) DESC NULLS LAST) END::INTEGER AS margin_rank
FROM sales
GROUP BY category
