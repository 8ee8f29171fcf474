-- uses: contacts, history
SELECT c.*, last_message_sent
FROM contacts c
LEFT JOIN (SELECT cnpj, customer_id, max(sent_at) AS last_message_sent, max(day) AS day
           FROM history WHERE campaign_type = 'loyalty' GROUP BY ALL) USING (cnpj, customer_id)
WHERE day IS NULL OR day < DATE '2025-02-13'
