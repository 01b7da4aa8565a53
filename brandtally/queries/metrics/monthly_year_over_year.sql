WITH c AS (SELECT source, account_id, month(date)::INT AS month_no, {{headline_sums}} FROM {{core}}
           WHERE {{this_year}} GROUP BY ALL),
p AS (SELECT source, account_id, month(date)::INT AS month_no, {{headline_sums}} FROM {{core}}
      WHERE date BETWEEN '2024-01-01' AND '2024-03-30' GROUP BY ALL)
SELECT source, account_id, month_no, c.sessions, p.sessions AS sessions_prev,
       round_even(1000 * (c.sessions - p.sessions) / nullif(p.sessions, 0), 0) / 10
           AS sessions_change_pct,
       c.clicks, p.clicks AS clicks_prev,
       round_even(1000 * (c.clicks - p.clicks) / nullif(p.clicks, 0), 0) / 10 AS clicks_change_pct
FROM c FULL JOIN p USING (source, account_id, month_no)
