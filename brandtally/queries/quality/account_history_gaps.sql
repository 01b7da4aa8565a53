SELECT source, account_id, account_name, first_date, latest_date, len(missing) AS missing_days,
       array_to_string(missing[1:5], ',') AS first_missing
FROM {{account_holes}} WHERE missing IS NOT NULL
