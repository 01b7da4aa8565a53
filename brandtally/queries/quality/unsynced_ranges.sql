WITH days AS (
    SELECT source,
           unnest(generate_series(min(date_from), DATE '2025-03-30', INTERVAL 1 DAY))::DATE AS day
    FROM sync_runs GROUP BY source
), missed AS (
    SELECT *, day - row_number() OVER (PARTITION BY source ORDER BY day)::INT AS stretch
    FROM days WHERE NOT EXISTS (
        FROM sync_runs run
        WHERE run.source = days.source AND status = 'success' AND day BETWEEN date_from AND date_to)
)
SELECT source, min(day) AS date_from, max(day) AS date_to, count(*) AS days
FROM missed GROUP BY source, stretch
