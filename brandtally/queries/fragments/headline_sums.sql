sum(clicks)::BIGINT AS clicks, sum(sessions)::BIGINT AS sessions, sum(spend) AS spend
