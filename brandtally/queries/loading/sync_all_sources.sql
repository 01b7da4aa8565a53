SELECT source, report, count(*) AS row_count,
       count(*) FILTER ({{in_window}}) AS window_rows,
       count(DISTINCT date) FILTER ({{in_window}}) AS window_days,
       {{headline_sums}},
       CASE WHEN source IN ('ga4', 'gsc', 'youtube', 'google_ads', 'meta_ads', 'mailer')
            THEN sum(count(*) FILTER (is_new)) OVER (PARTITION BY source)::BIGINT END AS run_rows
FROM {{synced}} GROUP BY source, report
