SELECT range_name, source, account_id, date_from, date_to, {{headline_sums}}
FROM (VALUES ('last_7d', DATE '2025-03-23', DATE '2025-03-30'),
             ('last_30d', DATE '2025-02-28', DATE '2025-03-30'),
             ('last_90d', DATE '2024-12-30', DATE '2025-03-30'),
             ('this_month', DATE '2025-03-01', DATE '2025-03-30'),
             ('last_month', DATE '2025-02-01', DATE '2025-02-28'),
             ('ytd', DATE '2025-01-01', DATE '2025-03-30'),
             ('explicit', DATE '2024-02-10', DATE '2024-03-10'),
             ('from_only', DATE '2024-11-15', DATE '2025-03-30'))
    AS ranges(range_name, date_from, date_to)
JOIN {{core}} ON date BETWEEN date_from AND date_to GROUP BY ALL
