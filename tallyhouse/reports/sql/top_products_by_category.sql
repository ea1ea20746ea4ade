-- Uses: sales
SELECT
    year, quarter, category,
    row_number() OVER (shelf ORDER BY sum(margin) DESC, product_id)::INTEGER AS margin_rank,
    product_id, sum(amount)::DOUBLE AS revenue, sum(margin)::DOUBLE AS gross_margin,
    sum(amount) / sum(sum(amount)) OVER shelf AS revenue_share
FROM (SELECT *, year(order_date)::INTEGER AS year, quarter(order_date)::INTEGER AS quarter FROM sales)
WHERE margin IS NOT NULL
GROUP BY year, quarter, category, product_id
WINDOW shelf AS (PARTITION BY year, quarter, category)
QUALIFY margin_rank <= 10
