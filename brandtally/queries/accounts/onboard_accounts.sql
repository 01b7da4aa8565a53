WITH added AS (
    SELECT source, account_id, name, true AS is_added
    FROM {{decided_requests}} WHERE outcome = 'added'
), built AS (
    SELECT 'ga4' AS source, * FROM ({{session_reports}})
    UNION ALL BY NAME SELECT 'ga4' AS source, * FROM ({{event_reports}})
    UNION ALL BY NAME SELECT 'gsc' AS source, * FROM ({{search_reports}})
), written AS (
    SELECT * FROM {{facts}} LEFT JOIN added USING (source, account_id)
    WHERE is_added IS NULL OR NOT {{this_year}}
    UNION ALL BY NAME
    SELECT *, coalesce(name, if(source = 'ga4', 'GA4 ', '') || account_id) AS account_name
    FROM built JOIN added USING (source, account_id) WHERE {{this_year}}
)
SELECT source, account_id, account_name, report, is_added IS NOT NULL AS onboarded,
       count(*) AS row_count, min(date) AS first_date, max(date) AS latest_date,
       sum(sessions)::BIGINT AS sessions, sum(clicks)::BIGINT AS clicks,
       sum(conversions) AS conversions
FROM written GROUP BY ALL
