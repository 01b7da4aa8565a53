SELECT account_id, event, parameter.key AS param, count(DISTINCT event_id) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT parameter.value) AS distinct_values,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM web_events
LEFT JOIN (FROM (SELECT event_id, unnest(params) AS parameter FROM web_events)
           WHERE parameter.key IS NOT NULL) USING (event_id)
GROUP BY ALL
