SELECT source, report, date_trunc('hour', received_at) AS received_hour,
       count(*) FILTER (valid) AS accepted, count(*) FILTER (NOT valid) AS rejected,
       sum(clicks) FILTER (valid)::BIGINT AS clicks,
       sum(sessions) FILTER (valid)::BIGINT AS sessions, sum(spend) FILTER (valid) AS spend
FROM {{lines}} GROUP BY ALL
