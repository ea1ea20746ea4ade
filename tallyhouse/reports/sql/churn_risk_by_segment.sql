-- Uses: sales, scd2_customers
SELECT
    segment, count(*) AS customers,
    count(*) FILTER (idle_days IS NULL OR idle_days > 90) AS at_risk_customers,
    count(*) FILTER (idle_days IS NULL) AS never_ordered,
    round((100 * at_risk_customers / customers)::DECIMAL(30, 10), 2)::DOUBLE AS at_risk_pct
FROM scd2_customers
LEFT JOIN (
    SELECT customer_id, max(max(order_date)) OVER () - max(order_date) AS idle_days FROM sales GROUP BY customer_id
) USING (customer_id)
WHERE _is_current
GROUP BY segment
