WITH weekly AS (
    SELECT account_id, page, date_trunc('week', date)::DATE AS week,
           sum(clicks)::BIGINT AS clicks, sum(impressions)::BIGINT AS impressions,
           sum(place * impressions) FILTER (impressions > 0)
               / sum(impressions) FILTER (impressions > 0 AND place IS NOT NULL) AS position
    FROM (SELECT *, extras->>'page' AS page, TRY_CAST(extras->>'position' AS DOUBLE) AS place
          FROM daily_facts WHERE source = 'gsc' AND report = 'pages')
    WHERE page IS NOT NULL GROUP BY ALL
)
SELECT c.*, p.position AS position_prev
FROM weekly c
LEFT JOIN weekly p ON p.account_id = c.account_id AND p.page = c.page AND p.week = c.week - 7
