-- uses: recorded
SELECT * FROM recorded WHERE created_at IS NOT NULL
