SELECT
    * EXCLUDE (state, _loaded_at),
    _loaded_at AS _valid_from,
    lead(_loaded_at) OVER (PARTITION BY product_id ORDER BY _loaded_at) AS _valid_to,
    _valid_to IS NULL AS _is_current
FROM (
    SELECT *, struct_pack(product_name, category, sub_category, unit_price, price_tier, in_stock, supplier_id) AS state
    FROM raw_products
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY _loaded_at)
)
