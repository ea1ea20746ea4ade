SELECT column_name, item_value, count(*) AS approx_count,
    sum(count(*)) OVER (PARTITION BY column_name)::BIGINT AS total_count
FROM (SELECT customer_id, nullif(product_id, 'UNKNOWN') AS product_id, page_url FROM raw_web_events)
UNPIVOT (item_value FOR column_name IN (customer_id, product_id, page_url))
GROUP BY column_name, item_value
QUALIFY approx_count * 1000 >= total_count
