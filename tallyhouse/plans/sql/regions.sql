-- The shop's sales regions with their keys, groups and time zones.
SELECT CAST(geography_key AS BIGINT) AS geography_key, region, region_group, timezone
FROM (VALUES
    (1, 'North America', 'Americas', 'America/New_York'),
    (2, 'Latin America', 'Americas', 'America/Sao_Paulo'),
    (3, 'Europe', 'EMEA', 'Europe/London'),
    (4, 'Asia Pacific', 'APAC', 'Asia/Singapore')
) AS regions(geography_key, region, region_group, timezone)
