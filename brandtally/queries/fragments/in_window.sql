date BETWEEN '2025-02-28' AND '2025-03-30'
