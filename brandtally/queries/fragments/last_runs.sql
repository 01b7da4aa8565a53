(SELECT * FROM sync_runs
 QUALIFY row_number() OVER (PARTITION BY source ORDER BY started_at DESC, id DESC) = 1)
