WITH extracts AS (
    SELECT * FROM {{extracts}} JOIN {{window_loads}} USING (load_id)
), final AS (
    SELECT *, true AS is_new
    FROM {{loaded_rows}} JOIN extracts USING (load_id, source, report, account_id)
    WHERE finished AND page_no BETWEEN 0 AND pages_read - 1
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM {{facts}} JOIN extracts USING (source, report, account_id)
    WHERE NOT finished AND {{in_window}}
), totals AS (
    SELECT source, report, account_id, count(*) FILTER (is_new) AS rows_written,
           count(*) AS row_count, {{headline_sums}}
    FROM final GROUP BY ALL
)
SELECT source, report, account_id, finished, coalesce(rows_written, 0) AS rows_written,
       coalesce(row_count, 0) AS row_count, clicks, sessions, spend,
       if(bool_and(finished) OVER (PARTITION BY source), 'success', 'error') AS run_status
FROM extracts LEFT JOIN totals USING (source, report, account_id)
