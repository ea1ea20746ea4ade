-- Uses: cleaned_customers
SELECT
    customer_id, email, full_name, region, segment, signup_date, is_active,
    _loaded_at AS _valid_from,
    lead(_loaded_at) OVER (PARTITION BY customer_id ORDER BY _loaded_at) AS _valid_to,
    _valid_to IS NULL AS _is_current
FROM (
    SELECT *, struct_pack(email, full_name, region, segment, signup_date, is_active) AS state
    FROM cleaned_customers
    WHERE email IS NOT NULL
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY _loaded_at)
)
