-- Uses: sales
SELECT
    grouping(year, region, category, segment)::INTEGER AS rolled_up, year, region, category, segment,
    count(*) AS total_orders, count(DISTINCT customer_id) AS customers,
    sum(amount)::DOUBLE AS revenue, sum(margin)::DOUBLE AS gross_margin
FROM (SELECT *, year(order_date)::INTEGER AS year FROM sales)
GROUP BY CUBE (year, region, category, segment)
HAVING count(*) > 0
