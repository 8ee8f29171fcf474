-- uses: contacts, history
SELECT * FROM contacts c
WHERE NOT EXISTS (SELECT 1 FROM history h
                  WHERE h.cnpj = c.cnpj AND h.customer_id = c.customer_id AND campaign_type = 'welcome')
