WITH judged AS (
    SELECT *, source = 'ga4' AND coalesce(list_contains(
               [campaign] || json_extract_string(extras, [
                   'channel', 'traffic_source', 'medium', 'landing_page', 'page', 'device',
                   'country', 'visitor_type', 'event']), '(other)'), false) AS overflow
    FROM (SELECT *, count(*) AS copies FROM {{facts}} GROUP BY ALL)
), found_before AS (
    SELECT [source, report, account_id] FROM ({{overcounts}})
), found_after AS (
    WITH daily_facts AS (SELECT * FROM judged WHERE NOT overflow)
    SELECT [source, report, account_id] FROM ({{overcounts}})
)
SELECT source, report, account_id, sum(copies)::BIGINT AS rows_before,
       sum(if(overflow, copies, 0))::BIGINT AS bucket_rows,
       sum(if(overflow, 0, copies - 1))::BIGINT AS repeated_rows,
       count(*) FILTER (NOT overflow) AS rows_after,
       (sum(sessions) FILTER (NOT overflow))::BIGINT AS sessions,
       (sum(clicks) FILTER (NOT overflow))::BIGINT AS clicks,
       sum(spend) FILTER (NOT overflow) AS spend,
       [source, report, account_id] IN (FROM found_before) AS over_before,
       [source, report, account_id] IN (FROM found_after) AS over_after
FROM judged GROUP BY source, report, account_id
