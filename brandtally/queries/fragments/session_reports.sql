WITH sessions AS {{sessions}}, shapes AS (
    SELECT 'core' AS report, campaign AS dim1, NULL AS dim2, * FROM sessions
    UNION ALL SELECT 'channels', channel, NULL, * FROM sessions
    UNION ALL SELECT 'sources', traffic_source, medium, * FROM sessions
    UNION ALL SELECT 'landing_pages', landing_page, channel, * FROM sessions
    UNION ALL SELECT 'audience', device, country, * FROM sessions
    UNION ALL SELECT 'visitors', if(session_no = 1, 'new', 'returning'), NULL, * FROM sessions
)
SELECT report, started_at::DATE AS date, account_id, dim1, dim2, count(*) AS sessions,
       if(report <> 'sources', count(DISTINCT user_id), NULL) AS users,
       if(report IN ('sources', 'landing_pages'), count(*) FILTER (session_no = 1), NULL)
           AS new_users,
       if(report NOT IN ('core', 'visitors'), count(*) FILTER (engaged), NULL) AS engaged_sessions,
       if(report = 'channels', sum(pageviews)::BIGINT, NULL) AS pageviews,
       sum(conversions)::DOUBLE AS conversions,
       if(report = 'core', sum(revenue), NULL) AS conversion_value
FROM shapes GROUP BY 1, 2, 3, 4, 5
