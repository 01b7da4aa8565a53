SELECT source, report, date, count(*) AS row_count, count(DISTINCT account_id) AS accounts,
       {{headline_sums}}
FROM (
    SELECT * FROM {{facts}}
    WHERE NOT (source IN ('google_ads', 'meta_ads') AND report = 'core'
               AND date BETWEEN '2025-03-23' AND '2025-03-30')
    UNION ALL BY NAME
    SELECT * FROM {{lines}}
    WHERE valid AND source = 'google_ads' AND report = 'core'
      AND date BETWEEN '2025-03-23' AND '2025-03-30'
) GROUP BY ALL
