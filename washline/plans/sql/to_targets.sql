-- uses: selected
SELECT * EXCLUDE (dialled) REPLACE (dialled AS phone) FROM selected WHERE customer_id IS NOT NULL
