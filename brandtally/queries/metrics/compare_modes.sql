SELECT *, round_even(1000 * (sessions - sessions_prev) / nullif(sessions_prev, 0), 0) / 10
              AS sessions_change_pct
FROM (
    SELECT mode, account_id, prev_from, prev_to,
           sum(sessions) FILTER (date >= '2025-03-01')::BIGINT AS sessions,
           sum(sessions) FILTER (date BETWEEN prev_from AND prev_to)::BIGINT AS sessions_prev
    FROM (VALUES ('prev_period', DATE '2025-01-30', DATE '2025-02-28'),
                 ('prev_day', DATE '2025-02-28', DATE '2025-03-29'),
                 ('prev_week', DATE '2025-02-22', DATE '2025-03-23'),
                 ('prev_month', DATE '2025-02-01', DATE '2025-02-28'),
                 ('prev_year', DATE '2024-03-01', DATE '2024-03-30'))
        AS modes(mode, prev_from, prev_to)
    JOIN {{core}} ON date BETWEEN prev_from AND prev_to OR date BETWEEN '2025-03-01' AND '2025-03-30'
    WHERE source = 'ga4' GROUP BY ALL
)
