-- Uses: stg_customers
SELECT customer_id, email,
    CASE
        WHEN email = '' THEN 'empty'
        WHEN length(email) > 200 THEN 'too_long'
        WHEN regexp_matches(email, '[\s\v]') THEN 'white_space'
        WHEN len(string_split(email, '@')) <> 2 OR starts_with(email, '@') THEN 'at_sign'
        WHEN NOT regexp_full_match(split_part(email, '@', 2), '[^.]+(\.[^.]+)+') THEN 'domain'
    END AS reason
FROM stg_customers
WHERE reason IS NOT NULL
