SELECT source, report, account_id, count(*) AS repeated_grains,
       sum(copies - 1)::BIGINT AS surplus_rows, min(date) AS first_date, max(date) AS latest_date
FROM (SELECT source, report, account_id, date, campaign_id, campaign,
             json_extract_string(extras, [
                 'channel', 'traffic_source', 'medium', 'landing_page', 'page', 'device',
                 'country', 'visitor_type', 'event', 'query', 'link']) AS dimensions,
             count(*) AS copies
      FROM {{facts}} GROUP BY ALL)
WHERE copies > 1 GROUP BY ALL
