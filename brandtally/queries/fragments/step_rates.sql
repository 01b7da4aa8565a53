-- Needs `active_users`, and `next_users`, which is null on the last step.
CASE WHEN next_users IS NULL THEN 1 WHEN active_users = 0 THEN 0
     ELSE next_users / active_users END AS completion_rate,
coalesce(active_users - next_users, 0) AS abandonments,
coalesce((active_users - next_users) / nullif(active_users, 0), 0) AS abandonment_rate
