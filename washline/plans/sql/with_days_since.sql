-- uses: sales
SELECT * EXCLUDE (wall_time, day), DATE '2025-03-15' - day AS age_days FROM sales
