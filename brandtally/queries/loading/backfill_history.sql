WITH chunks AS {{chunks}}, final AS (
    SELECT * FROM chunks JOIN {{loaded_rows}} USING (source, load_id) WHERE applied
    UNION ALL BY NAME
    SELECT * FROM chunks JOIN {{core}} USING (source)
    WHERE NOT applied AND date BETWEEN date_from AND date_to
)
SELECT source, date_from, date_to, account_id, count(*) AS row_count,
       count(DISTINCT date) AS days_with_data, {{headline_sums}}, sum(conversions) AS conversions
FROM final GROUP BY ALL
