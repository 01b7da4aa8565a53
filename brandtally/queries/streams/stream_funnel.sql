WITH RECURSIVE hits AS ({{purchase_hits}}), reached AS {{funnel_walk}}
SELECT funnel AS account_id, user_id, max(step_no) AS steps_reached, entered_at,
       max(ts) AS reached_at
FROM reached GROUP BY ALL
