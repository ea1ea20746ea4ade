-- Uses: stg_web_events
WITH starts AS (
    SELECT product_id, _loaded_at AS out_from
    FROM raw_products
    QUALIFY NOT in_stock AND lag(in_stock, 1, true) OVER (PARTITION BY product_id ORDER BY _loaded_at)
), stockouts AS (
    SELECT *, (
        SELECT min(_loaded_at) FROM raw_products p
        WHERE p.product_id = starts.product_id AND in_stock AND _loaded_at > out_from
    ) AS out_to
    FROM starts
)
SELECT
    s.*, count(*) FILTER (event_type = 'page_view') AS page_views,
    count(*) FILTER (event_type = 'add_to_cart') AS cart_adds, count(DISTINCT customer_id) AS customers
FROM stockouts s
LEFT JOIN (FROM stg_web_events WHERE product_id <> 'UNKNOWN' AND event_type IN ('page_view', 'add_to_cart')) e
    ON e.product_id = s.product_id AND event_ts >= out_from AND event_ts < ifnull(out_to, 'infinity')
GROUP BY ALL
