-- uses: sales
SELECT * EXCLUDE (wall_time, day) FROM sales
