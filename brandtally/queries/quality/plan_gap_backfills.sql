WITH missing AS (
    SELECT *, date - row_number() OVER (PARTITION BY source, account_id ORDER BY date)::INT AS hole
    FROM (SELECT source, account_id,
                 unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
          FROM {{core}} GROUP BY source, account_id)
    ANTI JOIN {{core}} USING (source, account_id, date)
)
SELECT source, account_id,
       row_number() OVER (PARTITION BY source, account_id ORDER BY min(date)) AS chunk_no,
       min(date) AS date_from, max(date) AS date_to, count(*) AS days,
       min(date) >= '2025-02-28' AS in_sync_window
FROM (SELECT *, (date - min(date) OVER (PARTITION BY source, account_id, hole)) // 90 AS part
      FROM missing)
GROUP BY source, account_id, hole, part
