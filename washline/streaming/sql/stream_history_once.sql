-- uses: recorded
SELECT DISTINCT * FROM recorded
