-- uses: contacts, history
SELECT *, (SELECT max(sent_at) FROM history h
           WHERE h.cnpj = c.cnpj AND h.customer_id = c.customer_id AND campaign_type = 'loyalty') AS last_message_sent
FROM contacts c
