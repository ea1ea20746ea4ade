-- Uses: sales, fact_orders_point_in_time
SELECT
    year(order_date)::INTEGER AS year, price_tier, count(*) AS total_orders, sum(amount)::DOUBLE AS revenue,
    sum(at_sale.gross_margin::DECIMAL(18, 2))::DOUBLE AS margin_at_historic_price,
    sum(margin)::DOUBLE AS margin_at_current_price,
    sum(round(amount - 0.40 * quantity * unit_price::DECIMAL(20, 2), 2))::DOUBLE AS margin_at_order_price
FROM sales
JOIN fact_orders_point_in_time at_sale USING (order_id)
WHERE at_sale.list_price IS NOT NULL AND sales.list_price IS NOT NULL AND unit_price IS NOT NULL
GROUP BY ALL
