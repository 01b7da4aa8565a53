(-- Every platform's backfill chunks, and whether the backfill gets to apply them.
 SELECT source, date_from, date_to, load_id,
        bool_and(load_id IS NOT NULL) OVER (PARTITION BY source ORDER BY date_from) AS applied
 FROM (SELECT source, 'core' AS report,
              unnest(['2024-04-01', '2024-06-30', '2024-09-28'])::DATE AS date_from,
              unnest(['2024-06-29', '2024-09-27', '2024-10-15'])::DATE AS date_to
       FROM unnest(['ga4', 'gsc', 'youtube', 'google_ads', 'meta_ads']) AS platforms(source))
 LEFT JOIN {{newest_loads}} USING (source, report, date_from, date_to))
