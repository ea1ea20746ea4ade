WITH loads AS (
    SELECT DISTINCT ON (order_id, _loaded_at) order_id, _loaded_at, upper(trim(order_status, ' ')) AS status
    FROM raw_orders
    WHERE _loaded_at IS NOT NULL
    ORDER BY customer_id DESC NULLS FIRST, product_id DESC NULLS FIRST, order_date DESC NULLS FIRST,
        quantity DESC NULLS FIRST, unit_price DESC NULLS FIRST, discount_pct DESC NULLS FIRST,
        revenue DESC NULLS FIRST, order_status DESC NULLS FIRST
), runs AS (
    SELECT * FROM loads
    QUALIFY [status] IS DISTINCT FROM lag([status]) OVER (PARTITION BY order_id ORDER BY _loaded_at)
), changes AS (
    SELECT order_id, lag(status) OVER life AS from_status, status AS to_status,
        (epoch_us(_loaded_at) - epoch_us(lag(_loaded_at) OVER life)) / 3600e6 AS wait
    FROM runs
    WINDOW life AS (PARTITION BY order_id ORDER BY _loaded_at)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS order_count,
    avg(wait) AS avg_wait_hours, median(wait) AS median_wait_hours
FROM changes
WHERE wait IS NOT NULL
GROUP BY ALL
