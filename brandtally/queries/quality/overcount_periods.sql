WITH days AS (
    SELECT *, coalesce(date - lag(date) OVER (
                  PARTITION BY source, account_id, report ORDER BY date) > 1, true) AS opens
    FROM {{daily_against_core}} WHERE core_amount <> 0 AND 100 * report_amount > 101 * core_amount
)
SELECT source, account_id, report, min(date) AS date_from, max(date) AS date_to, count(*) AS days,
       sum(core_amount)::BIGINT AS core_total, sum(report_amount)::BIGINT AS report_total
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY source, account_id, report ORDER BY date) AS run
      FROM days)
GROUP BY source, account_id, report, run
