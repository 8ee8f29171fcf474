-- Today's targets of every account that can run.
-- uses: recipients, accounts
SELECT a.tenant_id, r.* EXCLUDE (cnpj),
       TIMESTAMP '2025-03-15 09:30:00' AS created_at, 'pending' AS status, 0 AS attempts
FROM recipients r JOIN accounts a ON a.cnpj = r.cnpj
