SELECT account_id, date_trunc('week', date)::DATE AS week,
       coalesce(sum(sessions) FILTER (kind = 'new'), 0)::BIGINT AS new_sessions,
       coalesce(sum(sessions) FILTER (kind = 'returning'), 0)::BIGINT AS returning_sessions,
       coalesce(sum(sessions), 0)::BIGINT - new_sessions - returning_sessions AS other_sessions,
       returning_sessions / nullif(sum(sessions), 0) AS returning_share,
       count(DISTINCT date)::INT AS days_with_data
FROM (SELECT *, extras->>'visitor_type' AS kind FROM daily_facts)
WHERE source = 'ga4' AND report = 'visitors' GROUP BY 1, 2
