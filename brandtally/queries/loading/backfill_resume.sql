WITH sized AS (
    SELECT c.*,
           (SELECT count(*) FROM {{loaded_rows}} r WHERE r.load_id = c.load_id) AS new_rows,
           (SELECT count(*) FROM {{core}} f
            WHERE f.source = c.source AND date BETWEEN c.date_from AND c.date_to) AS old_rows,
           (SELECT coalesce(first(status ORDER BY loaded_at, load_id) = 'complete', false)
            FROM report_loads l
            WHERE l.source = c.source AND l.report = 'core'
              AND l.date_from = c.date_from AND l.date_to = c.date_to) AS first_try_works
    FROM {{chunks}} c
), stops AS (
    SELECT *, min(date_from) FILTER (NOT first_try_works) OVER (PARTITION BY source) AS first_stop,
           min(date_from) FILTER (NOT applied) OVER (PARTITION BY source) AS second_stop
    FROM sized
), tries AS (
    SELECT *, 1 AS attempt, first_try_works AS works FROM stops
    WHERE date_from <= coalesce(first_stop, date_from)
    UNION ALL
    SELECT *, 2, applied FROM stops
    WHERE date_from BETWEEN first_stop AND coalesce(second_stop, date_from)
)
SELECT source, attempt, date_from, date_to, if(works, 'success', 'error') AS status,
       if(works, new_rows, 0) AS rows_written,
       (SELECT sum(if(s.date_from < t.date_from + t.works::INT, s.new_rows, s.old_rows))::BIGINT
        FROM sized s WHERE s.source = t.source) AS table_rows
FROM tries t
