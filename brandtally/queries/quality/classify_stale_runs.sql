SELECT id, source, started_at, finished_at, status, crashed FROM {{closed_runs}}
