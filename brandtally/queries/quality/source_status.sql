WITH known AS (
    SELECT source, source IN (SELECT source FROM account_settings) AS active,
           count(date) AS row_count, max(date) AS latest_date
    FROM unnest(['ga4', 'gsc', 'youtube', 'google_ads', 'meta_ads', 'mailer', 'affiliates'])
        AS names(source)
    LEFT JOIN {{core}} USING (source) GROUP BY source
)
SELECT source, if(active, 'active', 'inactive') AS status, row_count, latest_date,
       CASE WHEN active AND latest_date IS NOT NULL
            THEN greatest(0, DATE '2025-03-30' - latest_date - {{lag_days}}) END AS days_behind,
       CASE WHEN days_behind = 0 THEN 'current' WHEN days_behind > 0 THEN 'stale'
            WHEN active THEN 'no_data' END AS freshness,
       CASE freshness WHEN 'stale' THEN days_behind || ' day(s) behind expected'
                      WHEN 'no_data' THEN 'no data yet' ELSE freshness END AS freshness_label,
       run.status AS last_status, started_at AS last_started_at, rows_written AS last_rows_written
FROM known LEFT JOIN {{last_runs}} run USING (source)
