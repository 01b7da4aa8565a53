(SELECT * FROM daily_facts WHERE coalesce(report, 'core') = 'core')
