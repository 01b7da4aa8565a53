SELECT account_id,
       row_number() OVER (
           PARTITION BY account_id ORDER BY sum(clicks) DESC NULLS LAST, query) AS rank_no,
       query, sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
       round_even(10000 * sum(clicks) / nullif(sum(impressions), 0), 0) / 10000 AS ctr
FROM (SELECT *, extras->>'query' AS query FROM daily_facts)
WHERE source = 'gsc' AND report = 'queries' AND date BETWEEN '2025-03-01' AND '2025-03-30'
  AND (extras->>'branded') = 'false' AND query IS NOT NULL
GROUP BY account_id, query QUALIFY rank_no <= 10
