WITH sides AS (
    SELECT source, account_id, date, extras->>'page' AS address, impressions, clicks
    FROM daily_facts WHERE source = 'gsc' AND report = 'pages'
    UNION ALL BY NAME
    SELECT source, account_id, date, extras->>'landing_page' AS address, sessions, conversions
    FROM daily_facts
    WHERE source = 'ga4' AND report = 'landing_pages' AND (extras->>'channel') = 'Organic Search'
)
SELECT lower(label) AS brand,
       coalesce(nullif(regexp_replace(
           split_part(split_part(address, '?', 1), '#', 1), '^https?://[^/]*', ''), ''), '/') AS path,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(sessions)::BIGINT AS sessions, sum(conversions) AS conversions,
       round_even(10000 * sum(conversions::DECIMAL(18, 4)) / nullif(sum(sessions), 0), 0) / 10000
           AS conversion_rate
FROM sides JOIN account_settings USING (source, account_id)
WHERE {{this_year}} AND label <> '' AND address NOT IN ('', '(other)')
GROUP BY ALL
