(SELECT * REPLACE (coalesce(report, 'core') AS report) FROM daily_facts)
