WITH winners AS (
    SELECT source, report, date, last(load_id ORDER BY loaded_at, load_id) AS load_id
    FROM (SELECT *, unnest(generate_series(date_from, date_to, INTERVAL 1 DAY))::DATE AS date
          FROM report_loads WHERE status = 'complete')
    GROUP BY ALL
)
SELECT source, report, date, load_id, count(account_id) AS row_count,
       count(DISTINCT account_id) AS accounts, {{headline_sums}}
FROM winners LEFT JOIN {{loaded_rows}} USING (source, report, date, load_id) GROUP BY ALL
