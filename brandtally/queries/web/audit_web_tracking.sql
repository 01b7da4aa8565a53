WITH sides AS (
    SELECT account_id, report, date, sessions::DOUBLE AS counted FROM ({{session_reports}})
    UNION ALL BY NAME
    SELECT account_id, report, date, events AS counted FROM ({{event_reports}})
    UNION ALL BY NAME
    SELECT account_id, report, date,
           if(report IN ('pages', 'events'), TRY_CAST(extras->>'events' AS DOUBLE), sessions)
               AS reported
    FROM {{facts}}
    WHERE source = 'ga4' AND report IN (
        'core', 'channels', 'sources', 'landing_pages', 'pages', 'audience', 'visitors', 'events')
)
SELECT account_id, report, sum(reported) AS reported, sum(counted) AS counted,
       sum(reported) / nullif(sum(counted), 0) AS ratio
FROM sides WHERE {{this_year}} GROUP BY ALL
