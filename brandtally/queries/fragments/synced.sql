(-- The fact table after the window of every source has been restated.
 SELECT *, false AS is_new FROM {{facts}}
 WHERE NOT ({{in_window}} AND (
     (source = 'mailer' AND report IN ('core', 'links'))
     OR [source, report] IN (SELECT [source, report] FROM {{window_loads}})))
 UNION ALL BY NAME
 SELECT *, true AS is_new FROM {{loaded_rows}} SEMI JOIN {{window_loads}} USING (load_id)
 UNION ALL BY NAME
 SELECT *, true AS is_new FROM {{lines}}
 WHERE valid AND source = 'mailer' AND report IN ('core', 'links') AND {{in_window}})
