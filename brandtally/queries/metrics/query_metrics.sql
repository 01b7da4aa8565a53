WITH brand AS (SELECT * FROM {{core}} WHERE account_name ILIKE '%cycles%'),
periods AS (
    SELECT source, account_name, first_day, {{headline_sums}},
           round_even(10000 * sum(clicks) / nullif(sum(impressions), 0), 0) AS points
    FROM brand JOIN (VALUES (DATE '2025-03-23'), (DATE '2025-03-16')) AS starts(first_day)
      ON date BETWEEN first_day AND first_day + 7
    GROUP BY ALL
), flags AS (
    SELECT source, account_name, bool_and(8 = (
               SELECT count(DISTINCT date) FROM {{core}} f
               WHERE f.source = b.source AND f.account_id = b.account_id
                 AND date BETWEEN '2025-03-23' AND '2025-03-30')) AS complete
    FROM (SELECT DISTINCT source, account_id, account_name FROM brand) b
    GROUP BY source, account_name
)
SELECT source, account_name,
       c.sessions, p.sessions AS sessions_prev,
       round_even(1000 * (c.sessions - p.sessions) / nullif(p.sessions, 0), 0) / 10
           AS sessions_change_pct,
       c.clicks, p.clicks AS clicks_prev,
       round_even(1000 * (c.clicks - p.clicks) / nullif(p.clicks, 0), 0) / 10 AS clicks_change_pct,
       c.points / 10000 AS ctr, p.points / 10000 AS ctr_prev,
       round_even(1000 * (c.points - p.points) / nullif(p.points, 0), 0) / 10 AS ctr_change_pct,
       complete
FROM (FROM periods WHERE first_day = '2025-03-23') c
FULL JOIN (FROM periods WHERE first_day = '2025-03-16') p USING (source, account_name)
JOIN flags USING (source, account_name)
