-- uses: recipients
SELECT *, TIMESTAMP '2025-03-15 09:30:00' AS created_at, 'pending' AS status, 0 AS attempts FROM recipients
