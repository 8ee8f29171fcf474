-- uses: targets, unreplaced
SELECT * FROM targets UNION ALL BY NAME SELECT * FROM unreplaced
