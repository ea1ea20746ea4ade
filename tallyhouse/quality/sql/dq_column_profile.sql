-- Uses: raw_cells
SELECT table_name, column_name, count(raw_cells.column_name) AS row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS approx_distinct
FROM information_schema.columns
LEFT JOIN raw_cells USING (table_name, column_name)
WHERE table_name IN ('raw_orders', 'raw_products', 'raw_customers', 'raw_web_events')
GROUP BY table_name, column_name
