{{search_reports}}
