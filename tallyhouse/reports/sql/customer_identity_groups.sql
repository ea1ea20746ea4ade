WITH RECURSIVE addresses AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS address FROM raw_customers WHERE contains(email, '@')
), reachable(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM raw_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reachable r
    JOIN addresses a ON a.customer_id = r.other_id
    JOIN addresses b USING (address)
)
SELECT customer_id, min(other_id) AS group_id, count(*) AS group_size FROM reachable GROUP BY customer_id
