(-- How far each tracked account's pages of each complete load can be read.
 WITH RECURSIVE lengths AS (
     SELECT load_id, account_id, page_no, page_size,
            coalesce(json_array_length(page, if(source LIKE '%ads', '$', '$.rows')), 0) AS size
     FROM {{pages}} WHERE page IS NOT NULL
 ), walk AS (
     SELECT load_id, account_id, 0::BIGINT AS pages_read, 0::BIGINT AS records, false AS finished
     FROM report_loads JOIN account_settings USING (source) WHERE status = 'complete'
     UNION ALL
     SELECT load_id, account_id, pages_read + 1, (records + size)::BIGINT,
            page_size IS NULL OR size < page_size
     FROM walk JOIN lengths USING (load_id, account_id) WHERE page_no = pages_read AND NOT finished
 )
 SELECT DISTINCT ON (load_id, account_id) * FROM walk ORDER BY pages_read DESC)
