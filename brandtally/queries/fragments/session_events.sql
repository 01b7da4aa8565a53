(SELECT *, sum(opens::INT) OVER (PARTITION BY account_id, user_id ORDER BY place)::INT AS session_no
 FROM (SELECT *, row_number() OVER by_time AS place,
              coalesce(ts > lag(ts) OVER by_time + INTERVAL 30 MINUTE, true) AS opens
       FROM {{events}} WHERE user_id IS NOT NULL
       WINDOW by_time AS (PARTITION BY account_id, user_id ORDER BY ts, event_id)))
