SELECT account_id,
       row_number() OVER (
           PARTITION BY account_id ORDER BY count(*) DESC, date, event, page NULLS LAST) AS row_no,
       date, event, page, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT (user_id, session_no)) FILTER (user_id IS NOT NULL) AS sessions,
       coalesce(sum(engagement_seconds), 0) AS engagement_seconds,
       coalesce(sum(revenue), 0) AS revenue,
       count(*) OVER (PARTITION BY account_id) >= 1000 AS truncated
FROM {{events}} LEFT JOIN (SELECT event_id, session_no FROM {{session_events}}) USING (event_id)
WHERE {{this_year}} GROUP BY account_id, date, event, page QUALIFY row_no <= 1000
