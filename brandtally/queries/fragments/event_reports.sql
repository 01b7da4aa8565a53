SELECT 'pages' AS report, date, account_id, page AS dim1, count(*) AS events,
       count(DISTINCT user_id) AS users, count(*) FILTER (event = 'page_view') AS pageviews,
       coalesce(sum(engagement_seconds), 0) AS engagement_seconds, NULL::DOUBLE AS conversions
FROM {{events}} GROUP BY ALL
UNION ALL
SELECT 'events', date, account_id, event, count(*), count(DISTINCT user_id), NULL, NULL,
       count(*) FILTER ({{is_conversion}})
FROM {{events}} GROUP BY ALL
