-- Uses: raw_rows
SELECT table_name, _loaded_at::DATE AS load_date, count(*) AS row_count, count(DISTINCT key_value) AS key_count,
    count(DISTINCT key_value) FILTER (_loaded_at = first_load) AS new_keys,
    sum(is_late::INTEGER)::BIGINT AS late_rows
FROM (SELECT *, min(_loaded_at) OVER (PARTITION BY table_name, key_value) AS first_load FROM raw_rows)
GROUP BY ALL
