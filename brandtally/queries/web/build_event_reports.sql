{{event_reports}}
