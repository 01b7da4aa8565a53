SELECT account_id, extras->>'traffic_source' AS traffic_source, extras->>'medium' AS medium,
       sum(sessions)::BIGINT AS sessions, sum(conversions) AS conversions,
       sum(TRY_CAST(extras->>'new_users' AS DOUBLE)) AS new_users,
       sum(TRY_CAST(extras->>'engaged_sessions' AS DOUBLE)) AS engaged_sessions,
       round_even(10000 * engaged_sessions / nullif(sum(sessions), 0), 0) / 10000 AS engagement_rate,
       round_even(10000 * sum(conversions::DECIMAL(18, 4)) / nullif(sum(sessions), 0), 0) / 10000
           AS conversion_rate
FROM daily_facts WHERE source = 'ga4' AND report = 'sources' AND {{this_year}} GROUP BY 1, 2, 3
