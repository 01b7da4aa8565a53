WITH RECURSIVE hits AS ({{purchase_hits}} AND {{this_year}}), reached AS {{funnel_walk}},
steps AS (
    SELECT funnel, step_no, count(user_id) AS active_users,
           lead(active_users) OVER (PARTITION BY funnel ORDER BY step_no) AS next_users
    FROM (SELECT DISTINCT account_id AS funnel, unnest([1, 2, 3, 4]) AS step_no
          FROM {{events}} WHERE user_id IS NOT NULL AND {{this_year}})
    LEFT JOIN reached USING (funnel, step_no) GROUP BY funnel, step_no
)
SELECT funnel AS account_id, step_no,
       ['1. Product', '2. Cart', '3. Checkout', '4. Purchase'][step_no] AS label, active_users,
       {{step_rates}}
FROM steps
