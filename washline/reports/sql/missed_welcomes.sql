-- uses: customers, history
SELECT cnpj, customer_id, min(c.registration_day) AS registration_day,
       (DATE '2025-03-14' - min(c.registration_day))::INT AS days_late
FROM customers c
WHERE id IS NOT NULL AND reachable AND c.registration_day < DATE '2025-03-14'
  AND NOT EXISTS (SELECT 1 FROM history h
                  WHERE h.cnpj = c.cnpj AND h.customer_id = c.customer_id AND campaign_type = 'welcome')
GROUP BY cnpj, customer_id
