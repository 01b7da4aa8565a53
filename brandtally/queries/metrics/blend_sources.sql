SELECT date, count(DISTINCT source) AS sources, sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(spend) AS spend, sum(sessions)::BIGINT AS sessions,
       sum(conversions) AS conversions, sum(TRY_CAST(extras->>'views' AS DOUBLE)) AS views,
       sum(TRY_CAST(extras->>'watch_minutes' AS DOUBLE)) AS watch_minutes
FROM {{core}} WHERE date BETWEEN '2024-01-01' AND '2025-03-30' GROUP BY ALL
