-- Uses: sales
SELECT order_id, customer_id, product_id, order_ts, order_date, region, segment, category, quantity,
    discount_pct, revenue, margin::DOUBLE AS gross_margin
FROM sales
