sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
sum(spend) AS spend, sum(conversions) AS conversions
