SELECT source, account_id, account_name, count(*) AS row_count,
       min(date) AS first_date, max(date) AS latest_date
FROM {{core}} GROUP BY ALL
