-- The orders that count as revenue.
-- Uses: linked_orders
SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month_start FROM linked_orders WHERE is_sale
