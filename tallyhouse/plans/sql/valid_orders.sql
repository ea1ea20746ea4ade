-- Cleaned orders whose newest version is valid, with their full time and their revenue as an exact decimal.
-- Uses: newest_orders
SELECT
    * REPLACE (
        CAST(order_date AS DATE) AS order_date,
        ifnull(discount_pct, 0) AS discount_pct,
        upper(trim(order_status, ' ')) AS order_status,
        upper(trim(shipping_region, ' ')) AS shipping_region,
        lower(trim(payment_method, ' ')) AS payment_method
    ),
    o.order_date AS order_ts,
    CAST(strftime(o.order_date, '%Y%m%d') AS BIGINT) AS date_key,
    CAST(revenue AS DECIMAL(18, 2)) AS amount
FROM newest_orders o
WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND revenue > 0 AND quantity > 0
