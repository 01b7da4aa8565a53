WITH months AS (
    SELECT account_id, [extras->>'channel'] AS name, month(date) AS month,
           sum(sessions)::BIGINT AS sessions,
           round_even(10000 * sum(TRY_CAST(extras->>'engaged_sessions' AS DOUBLE))
                      / nullif(sum(sessions), 0), 0) AS points
    FROM daily_facts
    WHERE source = 'ga4' AND report = 'channels' AND year(date) = 2025 AND day(date) <= 28
    GROUP BY ALL
)
SELECT account_id, name[1] AS channel, c.sessions, p.sessions AS sessions_prev,
       round_even(1000 * (c.sessions - p.sessions) / nullif(p.sessions, 0), 0) / 10
           AS sessions_change_pct,
       c.points / 10000 AS engagement_rate, p.points / 10000 AS engagement_rate_prev,
       round_even(1000 * (c.points - p.points) / nullif(p.points, 0), 0) / 10
           AS engagement_rate_change_pct
FROM (FROM months WHERE month = 2) c
FULL JOIN (FROM months WHERE month = 1) p USING (account_id, name)
