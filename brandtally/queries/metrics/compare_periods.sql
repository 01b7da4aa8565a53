WITH c AS (SELECT source, account_id, [campaign] AS name, {{headline_sums}} FROM {{core}}
           WHERE {{in_window}} GROUP BY ALL),
p AS (SELECT source, account_id, [campaign] AS name, {{headline_sums}} FROM {{core}}
      WHERE date BETWEEN '2025-01-28' AND '2025-02-27' GROUP BY ALL)
SELECT source, account_id, name[1] AS campaign,
       c.clicks, p.clicks AS clicks_prev,
       round_even(1000 * (c.clicks - p.clicks) / nullif(p.clicks, 0), 0) / 10 AS clicks_change_pct,
       c.sessions, p.sessions AS sessions_prev,
       round_even(1000 * (c.sessions - p.sessions) / nullif(p.sessions, 0), 0) / 10
           AS sessions_change_pct
FROM c FULL JOIN p USING (source, account_id, name)
