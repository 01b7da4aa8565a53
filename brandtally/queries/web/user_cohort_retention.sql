WITH activity AS (
    SELECT account_id, user_id, date_trunc('week', ts)::DATE AS week,
           min(week) OVER (PARTITION BY account_id, user_id) AS cohort_week
    FROM web_events WHERE user_id IS NOT NULL
)
SELECT account_id, cohort_week, (week - cohort_week) // 7 AS weeks_since, cohort_users,
       count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM activity
JOIN (SELECT account_id, cohort_week, count(DISTINCT user_id) AS cohort_users
      FROM activity GROUP BY ALL) USING (account_id, cohort_week)
GROUP BY 1, 2, 3, 4
