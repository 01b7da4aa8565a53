WITH RECURSIVE definitions AS (
    SELECT funnel_id AS funnel, account_id, date_from, date_to,
           generate_subscripts(steps, 1) AS step_no, unnest(steps) AS step
    FROM saved_funnels
    WHERE len(steps) BETWEEN 2 AND 10
      AND len([s FOR s IN steps IF s.name <> '' AND s.event <> '']) = len(steps)
), tests AS (
    SELECT *, step.event AS event, coalesce(step.param_value, step.page) AS wanted,
           CASE WHEN step.param_name <> '' THEN step.param_name
                WHEN step.page <> '' THEN 'page_location' END AS tested
    FROM definitions
), hits AS (
    SELECT funnel, user_id, place, ts, channel, step_no
    FROM {{session_events}} JOIN tests USING (account_id, event)
    WHERE date BETWEEN date_from AND date_to AND (tested IS NULL OR wanted IS NULL OR len([
        p FOR p IN params
        IF p.key = tested AND if(step.match_mode = 'exact', p.value = wanted, contains(p.value, wanted))
    ]) > 0)
), reached AS {{funnel_walk}}, steps AS (
    SELECT funnel, step_no, count(user_id) AS active_users,
           lead(active_users) OVER (PARTITION BY funnel ORDER BY step_no) AS next_users
    FROM definitions LEFT JOIN reached USING (funnel, step_no) GROUP BY funnel, step_no
)
SELECT funnel AS funnel_id, step_no, active_users,
       {{step_rates}}
FROM steps
