(SELECT DISTINCT ON (event_id) *, ts::DATE AS date FROM web_events)
