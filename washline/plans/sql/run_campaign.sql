-- uses: customers, sales, history, accounts
SELECT a.tenant_id, 'promo' AS campaign_type, customer_id, name, dialled AS phone,
       registration_text AS registration_date,
       TIMESTAMP '2025-03-15 09:30:00' AS created_at, 'pending' AS status, 0 AS attempts
FROM customers c JOIN accounts a ON a.cnpj = c.cnpj
WHERE id IS NOT NULL AND reachable
  AND DATE '2025-03-15' - timezone('America/Sao_Paulo', timezone('UTC', registered_ts))::DATE BETWEEN 7 AND 90
  AND NOT EXISTS (SELECT 1 FROM sales s WHERE s.cnpj = c.cnpj AND s.cpf = c.cpf AND s.status = 'SUCESSO')
  AND NOT EXISTS (SELECT 1 FROM history h
                  WHERE h.cnpj = c.cnpj AND h.customer_id = c.customer_id
                    AND h.campaign_type = 'promo' AND h.day >= DATE '2025-02-13')
QUALIFY row_number() OVER (PARTITION BY a.tenant_id, id ORDER BY name NULLS FIRST, dialled, registration_text) = 1
