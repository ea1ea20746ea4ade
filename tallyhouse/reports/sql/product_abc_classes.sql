-- Uses: sales
SELECT
    product_id, own::DOUBLE AS revenue, revenue_rank, so_far / total AS cumulative_share,
    CASE WHEN so_far - own < 0.80 * total THEN 'A' WHEN so_far - own < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT product_id, sum(amount) AS own, row_number() OVER best_first AS revenue_rank,
        sum(sum(amount)) OVER best_first AS so_far, sum(sum(amount)) OVER () AS total
    FROM sales
    GROUP BY product_id
    WINDOW best_first AS (ORDER BY sum(amount) DESC, product_id)
)
