-- uses: sales
SELECT * EXCLUDE (wall_time, day), day AS sale_day FROM sales
