SELECT source, report, account_id, 89 AS days_requested,
       (89 - len(missing))::INT AS days_with_data,
       coalesce(array_to_string(missing, ','), '') AS missing_dates
FROM (SELECT *, [day FOR day IN [DATE '2025-01-01' + n::INT FOR n IN range(89)]
                 IF NOT list_contains(days, day)] AS missing
      FROM (SELECT source, report, account_id, list(DISTINCT date) AS days FROM {{facts}}
            GROUP BY GROUPING SETS ((source, report, account_id), (source, report))))
