WITH search AS (
    SELECT *, date_trunc('month', date)::DATE AS month FROM {{facts}}
    WHERE source = 'gsc' AND {{this_year}}
)
SELECT account_id, month, total_clicks, coalesce(branded, 0) AS branded_clicks,
       total_clicks - branded_clicks AS non_branded_clicks,
       branded_clicks / nullif(total_clicks, 0) AS branded_share
FROM (SELECT account_id, month, coalesce(sum(clicks), 0)::BIGINT AS total_clicks
      FROM search WHERE report = 'core' GROUP BY ALL)
LEFT JOIN (SELECT account_id, month, sum(clicks)::BIGINT AS branded
           FROM search WHERE report = 'queries' AND (extras->>'branded') = 'true' GROUP BY ALL)
    USING (account_id, month)
