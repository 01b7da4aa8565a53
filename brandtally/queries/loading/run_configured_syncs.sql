WITH runs AS (
    SELECT source, reports, TIMESTAMP '2025-03-30 06:20:00' AS started_at,
           DATE '2025-03-30' - days AS date_from, DATE '2025-03-30' AS date_to
    FROM (VALUES ('ga4', 3, 8), ('youtube', 2, 1), ('meta_ads', 7, 1), ('gsc', 30, 5),
                 ('google_ads', 30, 1)) configured(source, days, reports)
), loads AS (
    SELECT * FROM {{newest_loads}} SEMI JOIN runs USING (source, date_from, date_to)
), written AS (
    SELECT source FROM {{loaded_rows}} SEMI JOIN loads USING (load_id)
), kept AS (
    SELECT f.source FROM {{facts}} f ANTI JOIN loads l
      ON f.source = l.source AND f.report = l.report AND date BETWEEN date_from AND date_to
), old AS (
    SELECT o.*, if(status = 'running' AND o.started_at < runs.started_at - INTERVAL 15 MINUTE,
                   runs.started_at, NULL) AS closed_at
    FROM sync_runs o LEFT JOIN runs ON o.source = runs.source
)
SELECT source, id AS old_id, started_at, date_from, date_to,
       if(closed_at IS NULL, status, 'error') AS status, rows_written, closed_at,
       NULL::BIGINT AS table_rows
FROM old
UNION ALL
SELECT source, NULL, started_at, date_from, date_to,
       if(reports = (SELECT count(*) FROM loads WHERE source = runs.source), 'success', 'error'),
       (SELECT count(*) FROM written WHERE source = runs.source), NULL,
       (SELECT count(*) FROM (FROM written UNION ALL FROM kept) WHERE source = runs.source)
FROM runs
