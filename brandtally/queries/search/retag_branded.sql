SELECT account_id, query, branded, count(*) AS row_count,
       count(*) FILTER (branded IS DISTINCT FROM (extras->>'branded')::BOOLEAN) AS changed_rows,
       sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions
FROM (SELECT *, {{query_is_branded}} AS branded
      FROM (SELECT *, extras->>'query' AS query FROM daily_facts
            WHERE source = 'gsc' AND report = 'queries')
      LEFT JOIN {{site_terms}} USING (account_id))
GROUP BY ALL
