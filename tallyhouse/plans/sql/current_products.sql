SELECT DISTINCT ON (product_id) * FROM raw_products ORDER BY _loaded_at DESC
