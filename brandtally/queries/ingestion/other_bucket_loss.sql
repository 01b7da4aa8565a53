SELECT load_id, account_id, report,
       count(*) FILTER (NOT overflow) AS kept_records,
       count(*) FILTER (overflow) AS dropped_records,
       coalesce(sum(amount) FILTER (NOT overflow AND amount % 1 = 0), 0)::BIGINT AS kept_sessions,
       coalesce(sum(amount) FILTER (overflow AND amount % 1 = 0), 0)::BIGINT AS dropped_sessions
FROM (SELECT *, TRY_CAST(named['sessions'] AS DOUBLE) AS amount FROM {{web_records}}) GROUP BY ALL
