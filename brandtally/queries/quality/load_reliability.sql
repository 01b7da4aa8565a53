SELECT source, date_trunc('month', started_at)::DATE AS month, count(*) AS runs,
       count(*) FILTER (status = 'success') AS succeeded,
       count(*) FILTER (status = 'error') AS failed, count(*) FILTER (crashed) AS crashed,
       coalesce(sum(rows_written) FILTER (status = 'success'), 0)::BIGINT AS rows_written,
       avg(epoch(finished_at - started_at)) FILTER (status = 'success') AS mean_seconds
FROM {{closed_runs}} GROUP BY ALL
