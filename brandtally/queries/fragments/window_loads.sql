(SELECT * FROM {{newest_loads}} WHERE date_from = '2025-02-28' AND date_to = '2025-03-30')
