(-- The pages of complete loads. An error reply has no `page`, like any other unreadable one.
 SELECT * REPLACE (
     if(json_exists(page, '$.error') AND coalesce(json_array_length(page, '$.rows'), 0) = 0,
        NULL, page) AS page)
 FROM (SELECT DISTINCT * EXCLUDE (payload), TRY_CAST(payload AS JSON) AS page
       FROM report_pages JOIN report_loads USING (load_id) WHERE status = 'complete'))
