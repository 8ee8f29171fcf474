-- Successful sales with a buyer and a time.
-- uses: sales
SELECT *, day BETWEEN DATE '2024-12-01' AND DATE '2025-03-15' AS in_period
FROM sales
WHERE status = 'SUCESSO' AND cpf IS NOT NULL AND sold_at IS NOT NULL
