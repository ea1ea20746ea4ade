-- Uses: stg_web_events
WITH clicks AS (
    FROM stg_web_events WHERE session_id IS NOT NULL AND event_ts IS NOT NULL
), views AS (
    SELECT session_id, min(event_ts) AS reached FROM clicks WHERE event_type = 'page_view' GROUP BY ALL
), carts AS (
    SELECT session_id, min(event_ts) AS reached FROM clicks JOIN views USING (session_id)
    WHERE event_type = 'add_to_cart' AND event_ts >= views.reached GROUP BY ALL
), checkouts AS (
    SELECT session_id, min(event_ts) AS reached FROM clicks JOIN carts USING (session_id)
    WHERE event_type = 'checkout_start' AND event_ts >= carts.reached GROUP BY ALL
), purchases AS (
    SELECT session_id, min(event_ts) AS reached FROM clicks JOIN checkouts USING (session_id)
    WHERE event_type = 'purchase' AND event_ts >= checkouts.reached GROUP BY ALL
)
SELECT
    date_trunc('month', event_ts)::DATE AS month_start, device, count(*) AS sessions,
    count(views.reached) AS viewed, count(carts.reached) AS carted, count(checkouts.reached) AS checked_out,
    count(purchases.reached) AS purchased, purchased / sessions AS conversion_rate
FROM (SELECT DISTINCT ON (session_id) * FROM clicks ORDER BY event_ts, event_id)
LEFT JOIN views USING (session_id)
LEFT JOIN carts USING (session_id)
LEFT JOIN checkouts USING (session_id)
LEFT JOIN purchases USING (session_id)
GROUP BY month_start, device
