-- Uses: scd2_customers
WITH spells AS (
    SELECT customer_id, segment, _valid_from
    FROM scd2_customers
    QUALIFY [segment] IS DISTINCT FROM lag([segment]) OVER (PARTITION BY customer_id ORDER BY _valid_from)
), moved AS (
    SELECT *, lag(segment) OVER life AS from_segment, lag(_valid_from) OVER life AS since
    FROM spells
    WINDOW life AS (PARTITION BY customer_id ORDER BY _valid_from)
)
SELECT
    date_trunc('month', _valid_from)::DATE AS month_start, from_segment, segment AS to_segment,
    count(*) AS moves, count(DISTINCT customer_id) AS customers,
    avg(epoch_us(_valid_from) - epoch_us(since)) / 86400e6 AS avg_days_before
FROM moved
WHERE since IS NOT NULL
GROUP BY ALL
