-- Each send once, with the least tax number of its customer.
-- uses: history, customers
SELECT *, (SELECT min(cpf) FROM customers c WHERE c.cnpj = s.cnpj AND c.customer_id = s.customer_id) AS cpf
FROM (SELECT DISTINCT cnpj, campaign_type, customer_id, sent_at, day
      FROM history
      WHERE customer_id IS NOT NULL AND sent_at IS NOT NULL) s
