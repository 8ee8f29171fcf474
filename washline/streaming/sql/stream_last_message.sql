-- uses: recorded, history
SELECT cnpj, campaign_type, customer_id, max(sent_at) AS last_message_sent
FROM (SELECT * FROM history UNION ALL BY NAME SELECT * FROM recorded)
WHERE customer_id IS NOT NULL
GROUP BY ALL
