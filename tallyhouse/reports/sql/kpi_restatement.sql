-- Uses: sales
WITH seen_at_close AS (
    SELECT DISTINCT ON (month_start, order_id) months.month_start::DATE AS month_start, raw_orders.*
    FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) AS months(month_start)
    JOIN raw_orders ON _loaded_at < months.month_start + INTERVAL 1 MONTH
    ORDER BY _loaded_at DESC, customer_id DESC NULLS FIRST, product_id DESC NULLS FIRST,
        order_date DESC NULLS FIRST, quantity DESC NULLS FIRST, unit_price DESC NULLS FIRST,
        discount_pct DESC NULLS FIRST, revenue DESC NULLS FIRST, order_status DESC NULLS FIRST
), sales_at_close AS (
    SELECT month_start, order_id, revenue::DECIMAL(18, 2) AS amount_at_close
    FROM seen_at_close
    WHERE date_trunc('month', order_date) = month_start
        AND customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue > 0 AND quantity > 0
        AND upper(trim(order_status, ' ')) NOT IN ('RETURNED', 'CANCELLED')
)
SELECT
    month_start,
    count(amount_at_close) AS orders_at_close, ifnull(sum(amount_at_close), 0)::DOUBLE AS revenue_at_close,
    count(amount) AS orders_now, ifnull(sum(amount), 0)::DOUBLE AS revenue_now,
    count(*) FILTER (amount_at_close IS NULL) AS orders_added, count(*) FILTER (amount IS NULL) AS orders_removed
FROM sales_at_close
FULL JOIN sales USING (month_start, order_id)
GROUP BY month_start
