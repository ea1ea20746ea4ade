-- Uses: current_products
SELECT product_id, unit_price, price_tier,
    CASE WHEN unit_price >= 150 THEN 'Premium' WHEN unit_price >= 30 THEN 'Mid' ELSE 'Budget' END AS expected_tier
FROM current_products
WHERE unit_price IS NOT NULL AND price_tier IS DISTINCT FROM expected_tier
