-- Uses: sales
SELECT
    category, total_orders,
    CASE WHEN NOT fits THEN NULL WHEN flat THEN 0 ELSE slope END AS slope,
    CASE WHEN fits THEN intercept END AS intercept,
    CASE WHEN fits AND NOT flat THEN r_squared END AS r_squared
FROM (
    SELECT
        category, count(*) AS total_orders,
        count(*) >= 30 AND count(DISTINCT discount_pct) > 1 AS fits, count(DISTINCT quantity) = 1 AS flat,
        regr_slope(quantity, discount_pct) AS slope, regr_intercept(quantity, discount_pct) AS intercept,
        regr_r2(quantity, discount_pct) AS r_squared
    FROM sales
    WHERE discount_pct BETWEEN 0 AND 1
    GROUP BY category
)
