SELECT account_id, date, count(*) AS impressions, count(*) FILTER (clicked) AS clicks,
       avg(position) AS position, count(*) FILTER (clicked AND branded) AS branded_clicks,
       clicks - branded_clicks AS non_branded_clicks
FROM (SELECT *, {{query_is_branded}} AS branded
      FROM search_log LEFT JOIN {{site_terms}} USING (account_id))
GROUP BY account_id, date
