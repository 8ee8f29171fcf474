-- uses: recipients
SELECT * FROM recipients
