-- Uses: valid_orders
SELECT order_id, revenue, expected::DOUBLE AS expected_revenue
FROM (
    SELECT *, unit_price::DECIMAL(20, 2) * quantity * (1 - discount_pct::DECIMAL(18, 2)) AS expected
    FROM valid_orders
)
WHERE abs(amount - expected) > 0.01
