SELECT source, account_id, report, sum(core_amount)::BIGINT AS core_total,
       sum(report_amount)::BIGINT AS report_total, report_total / nullif(core_total, 0) AS coverage,
       core_total <> 0 AND 100 * report_total > 101 * core_total AS over_count
FROM {{daily_against_core}} WHERE {{in_window}}
GROUP BY source, account_id, report HAVING bool_or(has_rows)
