date BETWEEN '2025-01-01' AND '2025-03-30'
