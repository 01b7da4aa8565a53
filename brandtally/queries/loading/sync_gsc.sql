SELECT report, date, account_id, account_name, query AS dim1,
       CASE WHEN report <> 'queries' THEN NULL WHEN is_new THEN {{query_is_branded}}
            ELSE (extras->>'branded')::BOOLEAN END AS branded,
       clicks, impressions,
       TRY_CAST(extras->>'ctr' AS DOUBLE) AS ctr,
       TRY_CAST(extras->>'position' AS DOUBLE) AS position
FROM (SELECT *, extras->>if(is_new, 'dim1', MAP {
                 'queries': 'query', 'pages': 'page', 'devices': 'device', 'countries': 'country'
             }[report]) AS query
      FROM {{synced}} WHERE source = 'gsc' AND {{in_window}})
LEFT JOIN {{site_terms}} USING (account_id)
