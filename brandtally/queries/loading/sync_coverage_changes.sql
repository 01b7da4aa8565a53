WITH days AS (
    SELECT source, report, account_id, date,
           count(*) FILTER (NOT is_after) AS had, count(*) FILTER (is_after) AS has
    FROM (SELECT source, report, account_id, date, false AS is_after FROM {{facts}}
          UNION ALL SELECT source, report, account_id, date, true FROM {{synced}})
    GROUP BY ALL
)
SELECT source, report, account_id, sum(had)::BIGINT AS rows_before, sum(has)::BIGINT AS rows_after,
       count(*) FILTER (had = 0) AS days_gained, count(*) FILTER (has = 0) AS days_lost,
       coalesce(string_agg(date::VARCHAR, ',' ORDER BY date) FILTER (has = 0), '') AS lost_dates
FROM days GROUP BY source, report, account_id HAVING days_gained + days_lost > 0
