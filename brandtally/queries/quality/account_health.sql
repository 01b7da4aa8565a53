SELECT source, accounts.* EXCLUDE (source), status AS last_status, started_at AS last_started_at
FROM (SELECT source, account_id, account_name, row_count, first_date, latest_date,
             coalesce(len(missing), 0) AS gap_days,
             greatest(0, DATE '2025-03-30' - latest_date - {{lag_days}}) AS days_behind,
             if(days_behind = 0, 'current', 'stale') AS freshness,
             coalesce(owner, 'default') AS owner
      FROM {{account_holes}} LEFT JOIN account_settings USING (source, account_id)) accounts
FULL JOIN {{last_runs}} USING (source)
