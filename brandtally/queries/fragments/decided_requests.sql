(WITH asked AS (
     SELECT *, bool_and(listings IS NOT NULL) OVER (PARTITION BY request_id) AS granted
     FROM (SELECT DISTINCT request_id, requested_at, login, source, unnest(account_ids) AS account_id
           FROM account_requests)
     LEFT JOIN (SELECT login, source, account_id, min(nullif(name, '')) AS name, count(*) AS listings
                FROM {{listed}} GROUP BY ALL) USING (login, source, account_id)
 )
 SELECT *, CASE WHEN NOT granted THEN 'rejected'
                WHEN [source, account_id] IN (SELECT [source, account_id] FROM account_settings)
                  OR row_number() OVER (PARTITION BY granted, source, account_id
                                        ORDER BY requested_at, request_id) > 1 THEN 'skipped'
                ELSE 'added' END AS outcome
 FROM asked)
