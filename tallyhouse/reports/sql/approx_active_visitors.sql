-- Uses: stg_web_events
WITH clicks AS (
    SELECT event_ts::DATE AS day, customer_id
    FROM stg_web_events
    WHERE customer_id IS NOT NULL AND year(event_ts) BETWEEN 2023 AND 2025
)
SELECT
    full_date, count(*) FILTER (day = full_date) AS event_count,
    count(DISTINCT customer_id) FILTER (day = full_date) AS active_1d,
    count(DISTINCT customer_id) FILTER (day > full_date - 7) AS active_7d,
    count(DISTINCT customer_id) AS active_30d
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS full_date FROM clicks)
LEFT JOIN clicks ON day BETWEEN full_date - 29 AND full_date
GROUP BY full_date
