-- uses: recorded
SELECT * EXCLUDE (event_id) FROM recorded
