SELECT source, account_id, account_name AS old_name, new_name,
       account_name <> new_name AS changed, count(*) AS row_count
FROM (SELECT *, coalesce({{current_name}}, account_name) AS new_name
      FROM daily_facts LEFT JOIN account_settings USING (source, account_id))
GROUP BY ALL
