SELECT date_from, date_to, {{ad_sums}}, sum(conversion_value) AS conversion_value,
       sum(sessions)::BIGINT AS sessions, sum(users)::BIGINT AS users,
       sum(TRY_CAST(extras->>'views' AS DOUBLE)) AS views
FROM (VALUES (DATE '2024-01-01', DATE '2025-03-30'), (DATE '2020-01-01', DATE '2020-01-31'))
    AS ranges(date_from, date_to)
LEFT JOIN {{core}} ON date BETWEEN date_from AND date_to GROUP BY ALL
