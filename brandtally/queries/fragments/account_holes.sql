(-- Every account name's span, with the days inside it on which the account has no core row.
 WITH spans AS (
     SELECT source, account_id, account_name, count(*) AS row_count,
            min(date) AS first_date, max(date) AS latest_date
     FROM {{core}} GROUP BY ALL
 ), holes AS (
     SELECT source, account_id, account_name, list(date ORDER BY date) AS missing
     FROM (SELECT *, unnest(generate_series(first_date, latest_date, INTERVAL 1 DAY))::DATE AS date
           FROM spans)
     ANTI JOIN {{core}} USING (source, account_id, date) GROUP BY ALL
 )
 SELECT * FROM spans LEFT JOIN holes USING (source, account_id, account_name))
