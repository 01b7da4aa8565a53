SELECT source, account_id, report, if(source = 'ga4', 'sessions', 'clicks') AS metric, account_name,
       sum(core_amount)::BIGINT AS core_total, sum(report_amount)::BIGINT AS report_total,
       round_even(1000 * (report_total - core_total) / core_total, 0) / 10 AS overcount_pct
FROM {{daily_against_core}}
JOIN (SELECT source, account_id, last(account_name ORDER BY date, account_name) AS account_name
      FROM {{core}} GROUP BY ALL) USING (source, account_id)
WHERE date BETWEEN (SELECT min(date) FROM {{core}}) AND (SELECT max(date) FROM {{core}})
GROUP BY source, account_id, report, account_name
HAVING core_total <> 0 AND 100 * report_total > 101 * core_total
