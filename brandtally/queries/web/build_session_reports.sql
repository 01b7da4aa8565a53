{{session_reports}}
