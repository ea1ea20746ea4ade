-- Uses: valid_orders, scd2_customers, scd2_products
SELECT
    order_id, order_ts, c._valid_from AS customer_valid_from, segment,
    p._valid_from AS product_valid_from, price_tier, p.unit_price AS list_price, revenue,
    round(amount - 0.40 * quantity * CAST(p.unit_price AS DECIMAL(20, 2)), 2)::DOUBLE AS gross_margin
FROM valid_orders o
LEFT JOIN scd2_customers c
    ON c.customer_id = o.customer_id AND c._valid_from <= order_ts AND order_ts < ifnull(c._valid_to, 'infinity')
LEFT JOIN scd2_products p
    ON p.product_id = o.product_id AND p._valid_from <= order_ts AND order_ts < ifnull(p._valid_to, 'infinity')
