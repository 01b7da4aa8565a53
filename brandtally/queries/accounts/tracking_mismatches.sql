SELECT source, account_id,
       CASE WHEN tracked THEN 'never_loaded' WHEN latest_loaded IS NULL THEN 'untracked_traffic'
            ELSE 'no_longer_tracked' END AS finding,
       latest_loaded, latest_traffic
FROM (SELECT source, account_id, true AS tracked FROM account_settings)
FULL JOIN (SELECT source, account_id, max(date) AS latest_loaded FROM {{core}} GROUP BY ALL)
    USING (source, account_id)
FULL JOIN (
    SELECT 'ga4' AS source, account_id, max(ts)::DATE AS latest_traffic FROM web_events GROUP BY ALL
    UNION ALL SELECT 'gsc', account_id, max(date) FROM search_log GROUP BY ALL
) USING (source, account_id)
WHERE tracked IS NULL OR latest_loaded IS NULL
