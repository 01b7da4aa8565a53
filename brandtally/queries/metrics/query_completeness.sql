SELECT *, days_with_data = 28 AS account_complete,
       count(*) FILTER (days_with_data < 28) OVER () AS incomplete_accounts,
       incomplete_accounts = 0 AS complete,
       days_with_data < 28 AND row_number() OVER (ORDER BY days_with_data, source, account_id) = 1
           AS is_worst
FROM (SELECT source, account_id, count(DISTINCT date) FILTER (
                 report = 'pages' AND date BETWEEN '2025-02-01' AND '2025-02-28')::INT AS days_with_data
      FROM {{facts}} WHERE source IN ('ga4', 'gsc') GROUP BY ALL HAVING bool_or(report = 'core'))
