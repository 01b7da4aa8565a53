(SELECT * FROM report_loads WHERE status = 'complete'
 QUALIFY row_number() OVER (
     PARTITION BY source, report, date_from, date_to ORDER BY loaded_at DESC, load_id DESC) = 1)
