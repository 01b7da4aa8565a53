SELECT *, count(*) OVER (PARTITION BY login, source, parent, name) > 1 AS duplicate_name,
       [source, account_id] IN (SELECT [source, account_id] FROM account_settings) AS configured,
       CASE WHEN source = 'ga4' AND duplicate_name
            THEN account_id IN (SELECT account_id FROM {{events}} WHERE {{in_window}}) END
           AS active_recently
FROM {{listed}}
