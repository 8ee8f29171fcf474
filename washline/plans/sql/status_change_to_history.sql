-- uses: recorded
SELECT * FROM recorded WHERE updated_at IS NOT NULL
