-- uses: targets
SELECT * FROM targets
