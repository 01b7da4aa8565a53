WITH RECURSIVE hits AS ({{purchase_hits}} AND {{this_year}}), reached AS {{funnel_walk}},
tracked AS (SELECT account_id, label FROM account_settings WHERE source = 'ga4'),
matched AS (
    SELECT request_no,
           if(id IS NOT NULL, [id], (
               SELECT list(account_id) FROM tracked
               WHERE contains(lower(coalesce(label, account_id)), lower(brand)))) AS named
    FROM (VALUES (1, '310000017', 'ZYXQUILLA'), (2, NULL, 'ZYXQUILLA'), (3, NULL, 'cycles'),
                 (4, NULL, 'nonesuch'), (5, NULL, NULL)) asked(request_no, id, brand)
), requests AS (
    SELECT *, CASE WHEN len(named) = 1 THEN 'resolved' WHEN len(named) > 1 THEN 'ambiguous'
                   ELSE 'unmatched' END AS outcome
    FROM matched
), steps AS (
    SELECT request_no, outcome, funnel AS account_id, step_no, count(user_id) AS active_users,
           lead(active_users) OVER (PARTITION BY request_no ORDER BY step_no) AS next_users
    FROM (SELECT *, named[1] AS funnel, unnest([1, 2, 3, 4]) AS step_no
          FROM requests WHERE outcome = 'resolved')
    LEFT JOIN reached USING (funnel, step_no) GROUP BY request_no, outcome, funnel, step_no
), answers AS (
    SELECT *,
           {{step_rates}}
    FROM steps
    UNION ALL BY NAME
    SELECT request_no, outcome,
           unnest(coalesce(named, (SELECT list(account_id) FROM tracked), [NULL])) AS account_id
    FROM requests WHERE outcome <> 'resolved'
)
SELECT request_no, outcome, account_id, label AS account_label, step_no, active_users,
       completion_rate, abandonments, abandonment_rate
FROM answers LEFT JOIN tracked USING (account_id)
