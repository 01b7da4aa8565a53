SELECT lower(label) AS brand, date_trunc('month', date)::DATE AS month,
       sum(sessions) FILTER (shape = 'ga4/core')::BIGINT AS sessions,
       sum(conversions) FILTER (shape = 'ga4/core') AS web_conversions,
       sum(sessions) FILTER (
           shape = 'ga4/channels' AND (extras->>'channel') = 'Organic Search')::BIGINT
           AS organic_sessions,
       sum(clicks) FILTER (shape = 'gsc/core')::BIGINT AS search_clicks,
       sum(clicks) FILTER (shape = 'gsc/queries' AND (extras->>'branded') = 'true')::BIGINT
           AS branded_clicks,
       sum(clicks) FILTER (shape LIKE '%ads/core')::BIGINT AS ad_clicks,
       sum(spend) FILTER (shape LIKE '%ads/core') AS ad_spend
FROM (SELECT *, source || '/' || report AS shape FROM {{facts}})
JOIN account_settings USING (source, account_id)
WHERE label <> '' AND source IN ('ga4', 'gsc', 'google_ads', 'meta_ads') AND {{this_year}}
GROUP BY ALL HAVING bool_or(report = 'core')
