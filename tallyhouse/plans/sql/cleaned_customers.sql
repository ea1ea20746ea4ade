-- Every RAW customer row with normalised text. A letter is upper case at the start and after a separator.
SELECT *, first_name || ' ' || last_name AS full_name
FROM (
    SELECT
        customer_id,
        lower(trim(email, ' ')) AS email,
        array_to_string([
            upper(word[1]) || word[2:]
            FOR word IN regexp_extract_all(
                lower(trim(COLUMNS('^(first_name|last_name|segment)$'), ' ')),
                '[^\s\v\-_.,:;/&]*[\s\v\-_.,:;/&]?'
            )
        ], ''),
        upper(trim(region, ' ')) AS region,
        CAST(signup_date AS DATE) AS signup_date,
        is_active IS TRUE AS is_active,
        _loaded_at
    FROM raw_customers
)
