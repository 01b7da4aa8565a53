(SELECT line_id, source, report, received_at,
        TRY_CAST(rec->>'date' AS DATE) AS date,
        rec->>'account_id' AS account_id,
        coalesce(rec->>'account_name', '') AS account_name,
        {{typed_fields}},
        coalesce(
            regexp_full_match(rec->>'date', '\d{4}-\d{2}-\d{2}') AND date IS NOT NULL
            AND account_id IS NOT NULL AND coalesce(rec->>'source', source) = source
            AND {{metrics_are_valid}}, false) AS valid
 FROM (SELECT *, TRY_CAST(line AS JSON) AS rec FROM connector_rows))
