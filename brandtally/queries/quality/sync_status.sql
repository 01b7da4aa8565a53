SELECT source, id, status, started_at, finished_at, date_from, date_to, rows_written, error_message,
       status = 'running' AND started_at > TIMESTAMP '2025-03-30 06:05:00' AS in_progress,
       bool_or(in_progress) OVER () AS any_in_progress
FROM {{last_runs}}
