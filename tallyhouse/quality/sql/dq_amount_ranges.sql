-- Uses: valid_orders, current_products
SELECT order_id, revenue, o.unit_price, p.unit_price AS list_price, quantity,
    greatest(revenue, abs(p.unit_price) * quantity) >= 1e20 AS beyond_stored_totals
FROM valid_orders o
LEFT JOIN current_products p USING (product_id)
WHERE greatest(revenue, abs(o.unit_price) * quantity, abs(p.unit_price) * quantity) >= 1e13
