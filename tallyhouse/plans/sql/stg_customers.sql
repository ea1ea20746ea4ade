-- Uses: cleaned_customers
SELECT customer_id, email, first_name, last_name, full_name, region, segment, signup_date, is_active, _loaded_at
FROM (SELECT DISTINCT ON (customer_id) * FROM cleaned_customers ORDER BY _loaded_at DESC)
WHERE email IS NOT NULL
