-- The newest RAW row of each order, valid or not.
SELECT *
FROM raw_orders
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY _loaded_at DESC NULLS FIRST, customer_id DESC NULLS FIRST, product_id DESC NULLS FIRST,
        order_date DESC NULLS FIRST, quantity DESC NULLS FIRST, unit_price DESC NULLS FIRST,
        discount_pct DESC NULLS FIRST, revenue DESC NULLS FIRST, order_status DESC NULLS FIRST,
        shipping_region DESC NULLS FIRST, payment_method DESC NULLS FIRST
)
