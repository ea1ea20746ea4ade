-- Uses: newest_orders
SELECT outcome, count(judged.outcome) AS row_count, ifnull(sum(revenue::DECIMAL(18, 2)), 0)::DOUBLE AS revenue
FROM unnest(['superseded', 'missing_id', 'not_positive', 'excluded_status', 'outside_calendar', 'counted'])
    AS outcomes(outcome)
LEFT JOIN (
    SELECT 'superseded' AS outcome, revenue FROM (FROM raw_orders EXCEPT ALL FROM newest_orders)
    UNION ALL
    SELECT
        CASE
            WHEN customer_id IS NULL OR product_id IS NULL THEN 'missing_id'
            WHEN (revenue > 0 AND quantity > 0) IS NOT TRUE THEN 'not_positive'
            WHEN order_status IS NULL OR upper(trim(order_status, ' ')) IN ('RETURNED', 'CANCELLED')
                THEN 'excluded_status'
            WHEN order_date IS NULL OR year(order_date) NOT BETWEEN 2023 AND 2025 THEN 'outside_calendar'
            ELSE 'counted'
        END,
        revenue
    FROM newest_orders
) AS judged USING (outcome)
GROUP BY outcome
