-- uses: recorded, customers, purchases
SELECT event_id, s.cnpj, campaign_type, customer_id, sent_at, min(sold_at) AS first_purchase_at,
       count(*) AS n_purchases, coalesce(sum(amount), 0)::DECIMAL(28, 2) AS revenue
FROM (SELECT DISTINCT * FROM recorded WHERE created_at IS NOT NULL) s
JOIN (SELECT cnpj, customer_id, min(cpf) AS cpf FROM customers GROUP BY ALL) b USING (cnpj, customer_id)
JOIN purchases p ON p.cnpj = s.cnpj AND p.cpf = b.cpf AND sold_at > sent_at AND sold_at <= sent_at + INTERVAL 168 HOUR
GROUP BY ALL
