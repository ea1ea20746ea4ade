-- Uses: sales
WITH buyer_months AS (
    SELECT customer_id, month_start, min(order_date) AS first_sale, count(*) AS orders, sum(amount) AS total
    FROM sales
    GROUP BY ALL
)
SELECT
    b.month_start,
    CASE WHEN s.order_date IS NULL THEN 'new' WHEN first_sale - s.order_date > 90 THEN 'won_back' ELSE 'retained' END
        AS buyer_stage,
    count(*) AS customers, sum(orders)::BIGINT AS total_orders, sum(total)::DOUBLE AS revenue
FROM buyer_months b
ASOF LEFT JOIN sales s ON s.customer_id = b.customer_id AND s.order_date < first_sale
GROUP BY ALL
