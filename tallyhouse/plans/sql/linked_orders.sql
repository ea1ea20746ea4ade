-- Valid orders with what the current dimensions say about them, and whether they count as sales.
-- Uses: valid_orders, scd2_customers, current_products, regions
SELECT
    o.*, g.*, c.segment, p.category, p.supplier_id,
    c.customer_id AS known_customer,
    p.product_id AS known_product,
    p.unit_price AS list_price,
    round(o.amount - 0.40 * o.quantity * CAST(p.unit_price AS DECIMAL(20, 2)), 2) AS margin,
    ifnull(order_status NOT IN ('RETURNED', 'CANCELLED') AND year(order_date) BETWEEN 2023 AND 2025, false)
        AS is_sale
FROM valid_orders o
LEFT JOIN (FROM scd2_customers WHERE _is_current) c ON c.customer_id = o.customer_id
LEFT JOIN current_products p ON p.product_id = o.product_id
LEFT JOIN regions g ON upper(g.region) = o.shipping_region
