WITH holes AS (
    SELECT source, account_id, date
    FROM (SELECT source, account_id,
                 unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
          FROM {{core}} GROUP BY source, account_id)
    ANTI JOIN {{core}} USING (source, account_id, date)
), winners AS (
    SELECT source, account_id, date, load_id, pages_read
    FROM holes JOIN report_loads USING (source) JOIN {{extracts}} USING (load_id, account_id)
    WHERE report = 'core' AND finished AND date BETWEEN date_from AND date_to
    QUALIFY row_number() OVER (
        PARTITION BY source, account_id, date ORDER BY loaded_at DESC, load_id DESC) = 1
), added AS (
    SELECT * FROM {{loaded_rows}} JOIN winners USING (load_id, source, account_id, date)
    WHERE page_no BETWEEN 0 AND pages_read - 1
)
SELECT source, account_id, count(DISTINCT date) AS missing_before,
       count(*) FILTER (load_id IS NULL) AS missing_after, count(load_id) AS rows_added,
       {{headline_sums}}
FROM holes LEFT JOIN added USING (source, account_id, date) GROUP BY source, account_id
