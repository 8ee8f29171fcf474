-- uses: customers, history, purchases
SELECT cnpj, date_trunc('month', registered)::DATE AS registration_month, welcomed, count(*) AS n_customers,
       count(*) FILTER (days_bought >= 1) AS n_returned, count(*) FILTER (days_bought >= 2) AS n_repeated
FROM (SELECT *,
             EXISTS (SELECT 1 FROM history h
                     WHERE h.cnpj = c.cnpj AND h.customer_id = c.customer_id AND campaign_type = 'welcome') AS welcomed,
             (SELECT count(DISTINCT day) FROM purchases p
              WHERE p.cnpj = c.cnpj AND p.cpf = c.cpf AND p.day - c.registered BETWEEN 1 AND 30) AS days_bought
      FROM (SELECT cnpj, customer_id, min(cpf) AS cpf, min(registration_day) AS registered
            FROM customers WHERE id IS NOT NULL GROUP BY cnpj, customer_id) c
      WHERE registered IS NOT NULL)
GROUP BY ALL
