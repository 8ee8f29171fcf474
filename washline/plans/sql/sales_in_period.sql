-- uses: sales
SELECT * EXCLUDE (wall_time, day) FROM sales WHERE day BETWEEN DATE '2024-12-01' AND DATE '2025-03-15'
