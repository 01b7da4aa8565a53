(SELECT * REPLACE (coalesce(restart, finished_at) AS finished_at,
                   if(restart IS NULL, status, 'error') AS status),
        restart IS NOT NULL AS crashed
 FROM (SELECT *, (SELECT min(started_at) FROM sync_runs later
                  WHERE run.status = 'running' AND later.source = run.source
                    AND later.started_at > run.started_at + INTERVAL 15 MINUTE) AS restart
       FROM sync_runs run))
