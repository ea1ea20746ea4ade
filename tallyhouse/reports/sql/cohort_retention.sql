-- Uses: sales
WITH bought AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month,
        datediff('month', cohort_month, month_start) AS months_since
    FROM sales
), grid AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size,
        unnest(generate_series(0, datediff('month', cohort_month, (SELECT max(month_start) FROM sales))))
            AS months_since
    FROM bought
    GROUP BY cohort_month
)
SELECT
    cohort_month, months_since::INTEGER AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, ifnull(sum(amount), 0)::DOUBLE AS revenue,
    active_customers / cohort_size AS retention
FROM grid
LEFT JOIN bought USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_size
