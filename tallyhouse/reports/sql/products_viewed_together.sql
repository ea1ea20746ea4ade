-- Uses: stg_web_events
WITH baskets AS (
    SELECT session_id, product_id, count(*) OVER (PARTITION BY product_id) AS popularity
    FROM stg_web_events
    WHERE session_id IS NOT NULL AND product_id <> 'UNKNOWN'
    GROUP BY session_id, product_id
)
SELECT
    a.product_id,
    row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id)::INTEGER AS pair_rank,
    b.product_id AS other_product_id, count(*) AS shared_sessions, count(*) / a.popularity AS confidence,
    confidence * (SELECT count(DISTINCT session_id) FROM baskets) / b.popularity AS lift
FROM baskets a
JOIN baskets b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, a.popularity, b.product_id, b.popularity
QUALIFY pair_rank <= 5
