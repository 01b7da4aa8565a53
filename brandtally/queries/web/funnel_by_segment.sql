WITH RECURSIVE hits AS (
    SELECT account_id AS funnel, user_id, place, ts, channel,
           list_position(['page_view', 'form_start', 'form_submit'], event) AS step_no
    FROM {{session_events}}
    WHERE step_no > 1 OR len([
        p FOR p IN params IF p.key = 'page_location' AND contains(p.value, '/pricing')]) > 0
), reached AS {{funnel_walk}}
SELECT funnel AS account_id, entry_channel AS channel, shown AS step_no,
       count(*) FILTER (walked.step_no = shown) AS active_users,
       median(epoch(ts - entered_at)) FILTER (walked.step_no = shown) AS median_seconds
FROM (SELECT *, unnest([1, 2, 3]) AS shown FROM reached) walked GROUP BY 1, 2, 3
