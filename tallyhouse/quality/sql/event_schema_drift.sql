SELECT
    member.key AS member_name,
    CASE
        WHEN member.type = 'VARCHAR' THEN 'string'
        WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(member.type)
    END AS json_type,
    count(*) AS record_count,
    min(landed_at) AS first_landed_at,
    max(landed_at) AS last_landed_at,
    member.key IN (
        'event_id', 'customer_id', 'product_id', 'event_type', 'event_ts', 'session_id', 'device', 'page_url'
    ) AS declared
FROM landing_events,
    json_each(CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text END) AS member
GROUP BY ALL
