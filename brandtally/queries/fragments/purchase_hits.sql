SELECT account_id AS funnel, user_id, place, ts, channel,
       list_position(['page_view', 'add_to_cart', 'begin_checkout', 'purchase'], event) AS step_no
FROM {{session_events}}
WHERE (step_no > 1 OR len([
    p FOR p IN params IF p.key = 'page_location' AND contains(p.value, '/products/')]) > 0)
