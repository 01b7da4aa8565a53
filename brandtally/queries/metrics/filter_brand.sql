SELECT extras->>'channel' AS channel, account_name, sum(sessions)::BIGINT AS sessions,
       round_even(10000 * sum(TRY_CAST(extras->>'engaged_sessions' AS DOUBLE))
                  / nullif(sum(sessions), 0), 0) / 10000 AS engagement_rate
FROM daily_facts
WHERE report = 'channels' AND {{this_year}}
  AND account_name IN (SELECT account_name FROM {{core}} WHERE account_name ILIKE '%cycles%')
GROUP BY ALL
